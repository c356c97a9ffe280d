-- Tenure by NTILE(4) of earliest opening (newest first = 10) and the share of owned accounts with a ledger row in the year to 1998-12-31.
WITH ledger AS (SELECT DISTINCT trans_id, account_id, trans_date FROM trans),
active AS (SELECT DISTINCT account_id FROM ledger WHERE trans_date > DATE '1998-12-31' - 365 AND trans_date <= DATE '1998-12-31'),
own AS (SELECT d.client_id AS customer_id, a.open_date, d.account_id IN (SELECT account_id FROM active) AS act
        FROM disposition d JOIN bank_account a USING (account_id) WHERE d.type = 'OWNER'),
agg AS (SELECT customer_id, min(open_date) AS earliest_open_date, count(*) AS n_accounts, count(*) FILTER (WHERE act) AS n_active FROM own GROUP BY customer_id),
q AS (SELECT customer_id, ntile(4) OVER (ORDER BY earliest_open_date DESC, customer_id) AS q FROM agg),
r AS (SELECT agg.*, [10, 40, 70, 100][q.q] AS pt,
        CASE WHEN n_active = n_accounts THEN 100 WHEN n_active > 0 THEN 40 ELSE 0 END AS ps,
        date_diff('day', earliest_open_date, DATE '1998-12-31') / 365.25 AS ty FROM agg JOIN q USING (customer_id))
SELECT customer_id, earliest_open_date, sign(ty) * floor(abs(ty) * 10 + 0.5 + 1e-7) / 10 AS tenure_years,
  CAST(n_accounts AS INTEGER) AS n_accounts, CAST(n_active AS INTEGER) AS n_active, pt AS points_tenure, ps AS points_status,
  (pt + ps) / 2.0 AS account_relationship_points
FROM r
