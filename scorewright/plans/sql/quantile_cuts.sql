-- Distinct ceil(k n / 4)-th smallest train values (k = 1..3) below the maximum, per candidate metric.
WITH f AS ({build_loan_features}),
lng AS (SELECT 'penalty_events' AS metric, CAST(penalty_events AS DOUBLE) AS v FROM f WHERE split = 'train'
        UNION ALL SELECT 'negative_balance_events', CAST(negative_balance_events AS DOUBLE) FROM f WHERE split = 'train'
        UNION ALL SELECT 'min_balance', CAST(min_balance AS DOUBLE) FROM f WHERE split = 'train'
        UNION ALL SELECT 'dti', dti FROM f WHERE split = 'train'
        UNION ALL SELECT 'balance_volatility', balance_volatility FROM f WHERE split = 'train'),
r AS (SELECT metric, v, row_number() OVER (PARTITION BY metric ORDER BY v) AS rn, count(*) OVER (PARTITION BY metric) AS n,
        max(v) OVER (PARTITION BY metric) AS mx FROM lng WHERE v IS NOT NULL),
c AS (SELECT DISTINCT r.metric, r.v AS cut FROM r, range(1, 4) k(k) WHERE r.rn = greatest(1, (k.k * r.n + 3) // 4) AND r.v <> r.mx)
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY cut) - 1 AS INTEGER) AS cut_index, cut FROM c
