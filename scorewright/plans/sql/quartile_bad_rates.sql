-- Bad rate of train loans with a value in each quartile band (before merging) of each candidate metric.
WITH f AS ({build_loan_features}),
cuts AS ({quantile_cuts}),
lng AS (SELECT 'penalty_events' AS metric, CAST(penalty_events AS DOUBLE) AS v, is_bad FROM f WHERE split = 'train'
        UNION ALL SELECT 'negative_balance_events', CAST(negative_balance_events AS DOUBLE), is_bad FROM f WHERE split = 'train'
        UNION ALL SELECT 'min_balance', CAST(min_balance AS DOUBLE), is_bad FROM f WHERE split = 'train'
        UNION ALL SELECT 'dti', dti, is_bad FROM f WHERE split = 'train'
        UNION ALL SELECT 'balance_volatility', balance_volatility, is_bad FROM f WHERE split = 'train'),
b AS (SELECT l.metric, l.is_bad, (SELECT count(*) FROM cuts c WHERE c.metric = l.metric AND c.cut < l.v) AS band FROM lng l WHERE l.v IS NOT NULL),
r AS (SELECT metric, band, count(*) FILTER (WHERE is_bad) * 1.0 / count(*) AS rate FROM b GROUP BY metric, band),
names(metric) AS (VALUES ('penalty_events'), ('negative_balance_events'), ('min_balance'), ('dti'), ('balance_volatility'))
SELECT n.metric,
  max(rate) FILTER (WHERE band = 0) AS bad_rate_q1, max(rate) FILTER (WHERE band = 1) AS bad_rate_q2,
  max(rate) FILTER (WHERE band = 2) AS bad_rate_q3, max(rate) FILTER (WHERE band = 3) AS bad_rate_q4
FROM names n LEFT JOIN r USING (metric) GROUP BY n.metric
