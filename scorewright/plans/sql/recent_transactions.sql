-- Each loan's last six ledger rows dated before the loan date minus 7 days, oldest first.
WITH ledger AS (SELECT DISTINCT * FROM trans),
r AS (SELECT l.loan_id, t.*, row_number() OVER (PARTITION BY l.loan_id ORDER BY t.trans_date DESC, t.trans_id DESC) AS k
      FROM loan l JOIN ledger t ON t.account_id = l.account_id AND t.trans_date < l.loan_date - 7)
SELECT loan_id, CAST(row_number() OVER (PARTITION BY loan_id ORDER BY trans_date, trans_id) AS INTEGER) AS position,
  trans_id, trans_date, type, operation, amount, balance, k_symbol
FROM r WHERE k <= 6
