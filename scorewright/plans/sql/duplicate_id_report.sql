-- Identifiers (first column) occurring in more than one row, with their number of distinct full rows.
WITH x AS (
  SELECT 'trans' AS table_name, CAST(trans_id AS BIGINT) AS id, count(*) AS n_rows, count(DISTINCT (trans_id, account_id, trans_date, type, operation, amount, balance, k_symbol, bank, partner_account)) AS n_variants FROM trans WHERE trans_id IS NOT NULL GROUP BY trans_id
  UNION ALL SELECT 'payment_history', payment_id, count(*), count(DISTINCT (payment_id, loan_id, due_date, amount_due, amount_paid, status)) FROM payment_history WHERE payment_id IS NOT NULL GROUP BY payment_id
  UNION ALL SELECT 'district', district_id, count(*), count(DISTINCT (district_id, name, region, inhabitants, avg_salary, unemployment_95, unemployment_96, entrepreneurs_per_1000, crimes_95, crimes_96)) FROM district WHERE district_id IS NOT NULL GROUP BY district_id
  UNION ALL SELECT 'bank_account', account_id, count(*), count(DISTINCT (account_id, district_id, frequency, open_date)) FROM bank_account WHERE account_id IS NOT NULL GROUP BY account_id
  UNION ALL SELECT 'bank_client', client_id, count(*), count(DISTINCT (client_id, birth_number, district_id)) FROM bank_client WHERE client_id IS NOT NULL GROUP BY client_id
  UNION ALL SELECT 'disposition', disp_id, count(*), count(DISTINCT (disp_id, client_id, account_id, type)) FROM disposition WHERE disp_id IS NOT NULL GROUP BY disp_id
  UNION ALL SELECT 'card', card_id, count(*), count(DISTINCT (card_id, disp_id, type, issued_date)) FROM card WHERE card_id IS NOT NULL GROUP BY card_id
  UNION ALL SELECT 'loan', loan_id, count(*), count(DISTINCT (loan_id, account_id, loan_date, amount, duration_months, monthly_payment, status)) FROM loan WHERE loan_id IS NOT NULL GROUP BY loan_id
  UNION ALL SELECT 'income_source', income_id, count(*), count(DISTINCT (income_id, customer_id, income_type, monthly_income, effective_date)) FROM income_source WHERE income_id IS NOT NULL GROUP BY income_id
  UNION ALL SELECT 'loan_product', product_id, count(*), count(DISTINCT (product_id, product_name, interest_rate, min_amount, max_amount, tenor_months)) FROM loan_product WHERE product_id IS NOT NULL GROUP BY product_id
  UNION ALL SELECT 'loan_application', application_id, count(*), count(DISTINCT (application_id, customer_id, product_id, application_date, requested_amount, status)) FROM loan_application WHERE application_id IS NOT NULL GROUP BY application_id
  UNION ALL SELECT 'risk_score', score_id, count(*), count(DISTINCT (score_id, customer_id, application_id, score_value, risk_grade, score_date)) FROM risk_score WHERE score_id IS NOT NULL GROUP BY score_id)
SELECT table_name, id, n_rows, n_variants FROM x WHERE n_rows > 1
