-- Repayment points per repeat borrower: on-time share of instalments due by 1998-12-31 and worst delinquency reached.
WITH p AS (SELECT DISTINCT * FROM payment_history WHERE due_date <= DATE '1998-12-31'),
pl AS (SELECT loan_id, count(*) AS n, count(*) FILTER (WHERE status = 'on_time') AS ot,
         min(due_date) FILTER (WHERE status = 'missed') AS fm FROM p GROUP BY loan_id),
w AS (SELECT loan_id, n, ot, coalesce(date_diff('day', fm, DATE '1998-12-31'), 0) AS dpd FROM pl),
o AS (SELECT client_id AS customer_id, account_id FROM disposition WHERE type = 'OWNER'),
c AS (SELECT o.customer_id, sum(w.n) AS n_rows, sum(w.ot) AS on_time,
        max(CASE WHEN dpd >= 180 THEN 180 WHEN dpd >= 90 THEN 90 WHEN dpd >= 60 THEN 60 WHEN dpd >= 30 THEN 30 ELSE 0 END) AS worst
      FROM w JOIN loan l USING (loan_id) JOIN o ON o.account_id = l.account_id GROUP BY o.customer_id),
s AS (SELECT customer_id, on_time * 100.0 / n_rows AS pct, worst FROM c)
SELECT customer_id, pct AS pct_on_time,
  CASE WHEN pct >= 95 THEN 100 WHEN pct >= 85 THEN 70 WHEN pct >= 70 THEN 40 ELSE 10 END AS points_on_time,
  CAST(worst AS INTEGER) AS worst_days_past_due,
  CASE worst WHEN 0 THEN 100 WHEN 30 THEN 60 WHEN 60 THEN 30 ELSE 0 END AS points_delinquency,
  ((CASE WHEN pct >= 95 THEN 100 WHEN pct >= 85 THEN 70 WHEN pct >= 70 THEN 40 ELSE 10 END)
   + (CASE worst WHEN 0 THEN 100 WHEN 30 THEN 60 WHEN 60 THEN 30 ELSE 0 END)) / 2.0 AS payment_behavior_points
FROM s
