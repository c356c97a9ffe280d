-- Rows of every table and the date ranges of ledger rows and loans.
SELECT 'district' AS table_name, count(*) AS n_rows, NULL::DATE AS min_date, NULL::DATE AS max_date FROM district
UNION ALL SELECT 'bank_account', count(*), NULL, NULL FROM bank_account
UNION ALL SELECT 'bank_client', count(*), NULL, NULL FROM bank_client
UNION ALL SELECT 'disposition', count(*), NULL, NULL FROM disposition
UNION ALL SELECT 'card', count(*), NULL, NULL FROM card
UNION ALL SELECT 'loan', count(*), min(loan_date), max(loan_date) FROM loan
UNION ALL SELECT 'trans', count(*), min(trans_date), max(trans_date) FROM trans
UNION ALL SELECT 'income_source', count(*), NULL, NULL FROM income_source
UNION ALL SELECT 'loan_product', count(*), NULL, NULL FROM loan_product
UNION ALL SELECT 'loan_application', count(*), NULL, NULL FROM loan_application
UNION ALL SELECT 'payment_history', count(*), NULL, NULL FROM payment_history
UNION ALL SELECT 'risk_score', count(*), NULL, NULL FROM risk_score
