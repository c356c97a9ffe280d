-- Share of train and of test loans in each quartile band (NULL values as band -1) of each candidate metric.
WITH f AS ({build_loan_features}),
cuts AS ({quantile_cuts}),
lng AS (SELECT split, 'penalty_events' AS metric, CAST(penalty_events AS DOUBLE) AS v FROM f
        UNION ALL SELECT split, 'negative_balance_events', CAST(negative_balance_events AS DOUBLE) FROM f
        UNION ALL SELECT split, 'min_balance', CAST(min_balance AS DOUBLE) FROM f
        UNION ALL SELECT split, 'dti', dti FROM f
        UNION ALL SELECT split, 'balance_volatility', balance_volatility FROM f),
b AS (SELECT l.split, l.metric,
        CASE WHEN l.v IS NULL THEN -1 ELSE (SELECT count(*) FROM cuts c WHERE c.metric = l.metric AND c.cut < l.v) END AS band FROM lng l),
t AS (SELECT count(*) FILTER (WHERE split = 'train') AS tt, count(*) FILTER (WHERE split = 'test') AS ts FROM f),
g AS (SELECT metric, band, count(*) FILTER (WHERE split = 'train') AS nt, count(*) FILTER (WHERE split = 'test') AS ns FROM b GROUP BY metric, band)
SELECT metric, CAST(band AS INTEGER) AS band, CASE WHEN tt > 0 THEN nt / tt END AS train_share, CASE WHEN ts > 0 THEN ns / ts END AS test_share
FROM g, t
