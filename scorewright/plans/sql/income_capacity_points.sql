-- Income points per customer: level by NTILE(4), diversification, request-to-income by NTILE(4) (55 when undefined).
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, income_type ORDER BY effective_date DESC, income_id DESC) AS k FROM income_source) WHERE k = 1),
t AS (SELECT customer_id, CAST(sum(monthly_income) AS DECIMAL(22,2)) AS total_income, CAST(count(DISTINCT income_type) AS INTEGER) AS n_types FROM cur GROUP BY customer_id),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY application_date DESC, application_id DESC) AS k FROM loan_application) WHERE k = 1),
j AS (SELECT t.*, CASE WHEN t.total_income <> 0 THEN CAST(a.requested_amount AS DOUBLE) / CAST(t.total_income AS DOUBLE) END AS ratio
      FROM t LEFT JOIN a USING (customer_id)),
q1 AS (SELECT customer_id, ntile(4) OVER (ORDER BY total_income, customer_id) AS q FROM j),
q2 AS (SELECT customer_id, ntile(4) OVER (ORDER BY ratio, customer_id) AS q FROM j WHERE ratio IS NOT NULL),
r AS (SELECT j.*, [10, 40, 70, 100][q1.q] AS pl, CASE WHEN n_types >= 2 THEN 100 ELSE 60 END AS pd, coalesce([100, 70, 40, 10][q2.q], 55) AS pr
      FROM j JOIN q1 USING (customer_id) LEFT JOIN q2 USING (customer_id))
SELECT customer_id, total_income, n_types, pl AS points_income_level, pd AS points_diversification, ratio, pr AS points_ratio,
  (pl + pd + pr) / 3.0 AS income_capacity_points
FROM r
