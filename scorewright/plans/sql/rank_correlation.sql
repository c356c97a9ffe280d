-- Spearman of each metric pair on train loans where both are present: Pearson of mid-ranks, 0 for a constant side.
WITH f AS ({build_loan_features}),
t AS (SELECT loan_id, CAST(penalty_events AS DOUBLE) AS m0, CAST(negative_balance_events AS DOUBLE) AS m1,
        CAST(min_balance AS DOUBLE) AS m2, dti AS m3, balance_volatility AS m4 FROM f WHERE split = 'train'),
names(i, metric) AS (VALUES (0, 'penalty_events'), (1, 'negative_balance_events'), (2, 'min_balance'), (3, 'dti'), (4, 'balance_volatility')),
lng AS (SELECT loan_id, 0 AS i, m0 AS v FROM t UNION ALL SELECT loan_id, 1, m1 FROM t UNION ALL SELECT loan_id, 2, m2 FROM t
        UNION ALL SELECT loan_id, 3, m3 FROM t UNION ALL SELECT loan_id, 4, m4 FROM t),
pairs AS (SELECT a.i AS ia, b.i AS ib FROM names a, names b WHERE a.i < b.i),
both_ AS (SELECT p.ia, p.ib, x.loan_id, x.v AS va, y.v AS vb FROM pairs p
          JOIN lng x ON x.i = p.ia JOIN lng y ON y.i = p.ib AND y.loan_id = x.loan_id WHERE x.v IS NOT NULL AND y.v IS NOT NULL),
rk AS (SELECT ia, ib, loan_id,
         rank() OVER (PARTITION BY ia, ib ORDER BY va) + (count(*) OVER (PARTITION BY ia, ib, va) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY ia, ib ORDER BY vb) + (count(*) OVER (PARTITION BY ia, ib, vb) - 1) / 2.0 AS rb FROM both_),
st AS (SELECT ia, ib, count(*) AS n, covar_pop(ra, rb) AS c, stddev_pop(ra) AS sa, stddev_pop(rb) AS sb FROM rk GROUP BY ia, ib)
SELECT na.metric AS metric_a, nb.metric AS metric_b, coalesce(st.n, 0) AS n,
  CASE WHEN st.n >= 2 AND st.sa > 0 AND st.sb > 0 THEN greatest(-1.0, least(1.0, st.c / (st.sa * st.sb))) ELSE 0.0 END AS spearman
FROM pairs p JOIN names na ON na.i = p.ia JOIN names nb ON nb.i = p.ib LEFT JOIN st ON st.ia = p.ia AND st.ib = p.ib
