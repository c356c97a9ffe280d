-- Window rows that charge penalty interest or leave a negative balance.
WITH ledger AS (SELECT DISTINCT * FROM trans)
SELECT l.loan_id, t.trans_id, t.trans_date, t.amount, t.balance, t.k_symbol,
  coalesce(nullif(trim(t.k_symbol), '') = 'penalty_interest', false) AS is_penalty, t.balance < 0 AS is_negative
FROM loan l JOIN ledger t ON t.account_id = l.account_id AND t.trans_date >= l.loan_date - 365 AND t.trans_date < l.loan_date
WHERE nullif(trim(t.k_symbol), '') = 'penalty_interest' OR t.balance < 0
