"""DataFrame-to-DataFrame operators: features, fit, scoring, validation, checks, reports,
the expert scorecard, loan servicing, data quality and monitoring."""
