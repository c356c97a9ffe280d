-- Calendar months without ledger rows strictly inside each account's first and last active month.
WITH m AS (SELECT DISTINCT account_id, CAST(date_trunc('month', trans_date) AS DATE) AS month FROM trans),
n AS (SELECT account_id, month, lead(month) OVER (PARTITION BY account_id ORDER BY month) AS nxt FROM m),
g AS (SELECT account_id, month, date_diff('month', month, nxt) - 1 AS gap_length FROM n WHERE nxt IS NOT NULL AND date_diff('month', month, nxt) > 1)
SELECT g.account_id, CAST(g.month + to_months(CAST(i.i AS INTEGER)) AS DATE) AS month, CAST(g.gap_length AS INTEGER) AS gap_length
FROM g, range(1, 1000) i(i) WHERE i.i <= g.gap_length
