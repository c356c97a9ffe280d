-- Every loan's ledger rows (each trans_id once) dated in the 365 days before the loan.
WITH ledger AS (SELECT DISTINCT * FROM trans)
SELECT l.loan_id, t.trans_id, t.account_id, t.trans_date, t.amount, t.balance
FROM loan l
JOIN ledger t ON t.account_id = l.account_id
 AND t.trans_date >= l.loan_date - 365 AND t.trans_date < l.loan_date
