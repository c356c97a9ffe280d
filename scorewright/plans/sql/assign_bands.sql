-- Quartile band of every train loan and candidate metric; NULL values go to the top band when train Gini > 0, else band 0.
WITH f AS ({build_loan_features}),
cuts AS ({quantile_cuts}),
g AS ({metric_gini}),
lng AS (SELECT loan_id, 'penalty_events' AS metric, CAST(penalty_events AS DOUBLE) AS v FROM f WHERE split = 'train'
        UNION ALL SELECT loan_id, 'negative_balance_events', CAST(negative_balance_events AS DOUBLE) FROM f WHERE split = 'train'
        UNION ALL SELECT loan_id, 'min_balance', CAST(min_balance AS DOUBLE) FROM f WHERE split = 'train'
        UNION ALL SELECT loan_id, 'dti', dti FROM f WHERE split = 'train'
        UNION ALL SELECT loan_id, 'balance_volatility', balance_volatility FROM f WHERE split = 'train'),
nc AS (SELECT g.metric, (SELECT count(*) FROM cuts c WHERE c.metric = g.metric) AS ncuts, g.gini_train FROM g)
SELECT l.loan_id, l.metric,
  CAST(CASE WHEN l.v IS NULL THEN (CASE WHEN nc.gini_train > 0 THEN nc.ncuts ELSE 0 END)
       ELSE (SELECT count(*) FROM cuts c WHERE c.metric = l.metric AND c.cut < l.v) END AS INTEGER) AS band
FROM lng l JOIN nc USING (metric)
