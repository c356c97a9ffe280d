-- Raw values of the coded columns with counts and a valid / blank / untrimmed / unknown status.
WITH v AS (
  SELECT 'bank_account' AS table_name, 'frequency' AS column_name, frequency AS raw_value, ['monthly', 'weekly', 'after_transaction'] AS dom FROM bank_account
  UNION ALL SELECT 'disposition', 'type', type, ['OWNER', 'DISPONENT'] FROM disposition
  UNION ALL SELECT 'card', 'type', type, ['junior', 'classic', 'gold'] FROM card
  UNION ALL SELECT 'loan', 'status', status, ['A', 'B', 'C', 'D'] FROM loan
  UNION ALL SELECT 'trans', 'type', type, ['credit', 'withdrawal'] FROM trans
  UNION ALL SELECT 'trans', 'operation', operation, ['cash_deposit', 'transfer_in', 'cash_withdrawal', 'card_withdrawal', 'transfer_out'] FROM trans
  UNION ALL SELECT 'trans', 'k_symbol', k_symbol, ['interest', 'pension', 'household', 'insurance', 'loan_payment', 'statement_fee', 'penalty_interest'] FROM trans
  UNION ALL SELECT 'income_source', 'income_type', income_type, ['salary', 'business', 'rental', 'other'] FROM income_source
  UNION ALL SELECT 'loan_application', 'status', status, ['approved', 'rejected', 'pending'] FROM loan_application
  UNION ALL SELECT 'payment_history', 'status', status, ['on_time', 'late', 'missed'] FROM payment_history
  UNION ALL SELECT 'risk_score', 'risk_grade', risk_grade, ['A', 'B', 'C', 'D', 'E'] FROM risk_score)
SELECT table_name, column_name, raw_value, count(*) AS n,
  CASE WHEN list_contains(any_value(dom), raw_value) THEN 'valid' WHEN trim(raw_value) = '' THEN 'blank'
       WHEN list_contains(any_value(dom), trim(raw_value)) THEN 'untrimmed' ELSE 'unknown' END AS status
FROM v WHERE raw_value IS NOT NULL GROUP BY table_name, column_name, raw_value
