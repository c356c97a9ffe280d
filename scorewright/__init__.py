"""Explainable credit scorecards on Spark.

The package turns a retail bank's accounts, holders, cards, loans and ledger into
point-in-time loan features, learns a banded points scorecard from loan outcomes,
scores and explains every loan, validates the result out of time, and also runs a
judgement-based customer scorecard, loan-servicing rules, data checks and portfolio
reports. Every step is a DataFrame transformation; only small per-metric or
per-band summaries ever reach the Spark driver.
"""

__version__ = "0.1.0"
