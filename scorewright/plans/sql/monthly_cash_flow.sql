-- Money in, money out and closing balance per loan and month of its window.
WITH ledger AS (SELECT DISTINCT * FROM trans),
win AS (SELECT l.loan_id, t.*, CAST(date_trunc('month', t.trans_date) AS DATE) AS month,
          row_number() OVER (PARTITION BY l.loan_id, date_trunc('month', t.trans_date) ORDER BY t.trans_date DESC, t.trans_id DESC) AS k
        FROM loan l JOIN ledger t ON t.account_id = l.account_id AND t.trans_date >= l.loan_date - 365 AND t.trans_date < l.loan_date)
SELECT loan_id, month,
  CAST(coalesce(sum(amount) FILTER (WHERE type = 'credit'), 0) AS DECIMAL(22,2)) AS money_in,
  CAST(coalesce(sum(amount) FILTER (WHERE type = 'withdrawal'), 0) AS DECIMAL(22,2)) AS money_out,
  max(balance) FILTER (WHERE k = 1) AS closing_balance
FROM win GROUP BY loan_id, month
