-- Ledger rows with an earlier-posted (smaller trans_id) row of a later date on the same account.
WITH ledger AS (SELECT DISTINCT * FROM trans),
r AS (SELECT trans_id, account_id, trans_date,
        max(trans_date) OVER (PARTITION BY account_id ORDER BY trans_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM ledger)
SELECT trans_id, account_id, trans_date, CAST(date_diff('day', trans_date, prev_max) AS INTEGER) AS lag_days FROM r WHERE prev_max > trans_date
