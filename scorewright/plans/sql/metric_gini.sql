-- Gini of each candidate metric by plain pair counting: (bad, good) pairs where the bad value is larger, ties half.
WITH f AS ({build_loan_features}),
lng AS (SELECT loan_id, split, is_bad, 'penalty_events' AS metric, 0 AS o, CAST(penalty_events AS DOUBLE) AS v FROM f
        UNION ALL SELECT loan_id, split, is_bad, 'negative_balance_events', 1, CAST(negative_balance_events AS DOUBLE) FROM f
        UNION ALL SELECT loan_id, split, is_bad, 'min_balance', 2, CAST(min_balance AS DOUBLE) FROM f
        UNION ALL SELECT loan_id, split, is_bad, 'dti', 3, dti FROM f
        UNION ALL SELECT loan_id, split, is_bad, 'balance_volatility', 4, balance_volatility FROM f),
sc AS (SELECT 'all' AS scope, * FROM lng WHERE v IS NOT NULL UNION ALL SELECT 'train', * FROM lng WHERE v IS NOT NULL AND split = 'train'),
cnt AS (SELECT scope, metric, count(*) FILTER (WHERE is_bad) AS nb, count(*) FILTER (WHERE NOT is_bad) AS ng FROM sc GROUP BY 1, 2),
pr AS (SELECT b.scope, b.metric, sum(CASE WHEN b.v > g.v THEN 2 WHEN b.v = g.v THEN 1 ELSE 0 END) AS w2
       FROM sc b JOIN sc g ON b.scope = g.scope AND b.metric = g.metric AND b.is_bad AND NOT g.is_bad GROUP BY 1, 2),
gi AS (SELECT cnt.scope, cnt.metric, nb, ng,
         CASE WHEN nb > 0 AND ng > 0 THEN CAST(coalesce(w2, 0) - nb * ng AS DOUBLE) / CAST(nb * ng AS DOUBLE) END AS gini
       FROM cnt LEFT JOIN pr USING (scope, metric)),
names AS (SELECT DISTINCT metric FROM lng)
SELECT n.metric, coalesce(t.nb + t.ng, 0) AS n_train, coalesce(t.nb, 0) AS n_bad_train, t.gini AS gini_train, a.gini AS gini_all
FROM names n LEFT JOIN gi t ON t.metric = n.metric AND t.scope = 'train' LEFT JOIN gi a ON a.metric = n.metric AND a.scope = 'all'
