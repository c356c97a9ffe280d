-- Closing balance and row count of every month with rows in each loan's window.
WITH ledger AS (SELECT DISTINCT * FROM trans),
win AS (SELECT l.loan_id, t.*, CAST(date_trunc('month', t.trans_date) AS DATE) AS month,
          row_number() OVER (PARTITION BY l.loan_id, date_trunc('month', t.trans_date) ORDER BY t.trans_date DESC, t.trans_id DESC) AS k,
          count(*) OVER (PARTITION BY l.loan_id, date_trunc('month', t.trans_date)) AS n
        FROM loan l JOIN ledger t ON t.account_id = l.account_id
        AND t.trans_date >= l.loan_date - 365 AND t.trans_date < l.loan_date)
SELECT loan_id, month, balance AS month_end_balance, CAST(n AS INTEGER) AS n_rows FROM win WHERE k = 1
