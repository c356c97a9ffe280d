-- Outstanding balance, days past due and status of every loan from its payments due by 1998-12-31.
WITH p AS (SELECT DISTINCT * FROM payment_history WHERE due_date <= DATE '1998-12-31'),
g AS (SELECT loan_id, count(*) AS n_due, sum(amount_paid) AS paid, min(due_date) FILTER (WHERE status = 'missed') AS first_missed FROM p GROUP BY loan_id),
j AS (SELECT l.loan_id, l.amount, l.duration_months, coalesce(g.n_due, 0) AS n_due, coalesce(g.paid, 0) AS paid, g.first_missed,
        coalesce(date_diff('day', g.first_missed, DATE '1998-12-31'), 0) AS dpd FROM loan l LEFT JOIN g USING (loan_id))
SELECT loan_id, CAST(n_due AS INTEGER) AS n_due, CAST(paid AS DECIMAL(22,2)) AS paid,
  CAST(greatest(0, amount - paid) AS DECIMAL(22,2)) AS outstanding, first_missed, CAST(dpd AS INTEGER) AS days_past_due,
  CASE WHEN dpd >= 180 THEN 'written_off' WHEN dpd >= 30 THEN 'delinquent'
       WHEN n_due = duration_months AND greatest(0, amount - paid) = 0 THEN 'closed' ELSE 'current' END AS status
FROM j
