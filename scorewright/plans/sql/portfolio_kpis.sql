-- Headline figures of the latest past score per customer (as of 1998-12-31) and repeat borrowers among them.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score_date DESC, score_id DESC) AS k
                          FROM risk_score WHERE score_date <= DATE '1998-12-31') WHERE k = 1),
b AS (SELECT DISTINCT client_id AS customer_id FROM disposition WHERE type = 'OWNER' AND account_id IN (SELECT account_id FROM loan))
SELECT count(*) AS n_customers, avg(score_value) AS mean_score, quantile_cont(CAST(score_value AS DOUBLE), 0.5) AS median_score,
  CAST(min(score_value) AS INTEGER) AS min_score, CAST(max(score_value) AS INTEGER) AS max_score,
  count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM b)) AS repeat_borrowers,
  count(*) - count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM b)) AS first_time
FROM l
