-- Violations of keys, required columns, references, uniqueness, code domains and ranges, one row per rule and column.
SELECT 'district' AS table_name, 'primary_key' AS rule, 'district_id' AS column_name, count(*) - count(DISTINCT district_id) AS violations FROM district
UNION ALL SELECT 'district', 'not_null', 'district_id', count(*) - count(district_id) FROM district
UNION ALL SELECT 'district', 'not_null', 'name', count(*) - count(name) FROM district
UNION ALL SELECT 'district', 'not_null', 'region', count(*) - count(region) FROM district
UNION ALL SELECT 'bank_account' AS table_name, 'primary_key' AS rule, 'account_id' AS column_name, count(*) - count(DISTINCT account_id) AS violations FROM bank_account
UNION ALL SELECT 'bank_account', 'not_null', 'account_id', count(*) - count(account_id) FROM bank_account
UNION ALL SELECT 'bank_account', 'not_null', 'district_id', count(*) - count(district_id) FROM bank_account
UNION ALL SELECT 'bank_account', 'not_null', 'frequency', count(*) - count(frequency) FROM bank_account
UNION ALL SELECT 'bank_account', 'not_null', 'open_date', count(*) - count(open_date) FROM bank_account
UNION ALL SELECT 'bank_client' AS table_name, 'primary_key' AS rule, 'client_id' AS column_name, count(*) - count(DISTINCT client_id) AS violations FROM bank_client
UNION ALL SELECT 'bank_client', 'not_null', 'client_id', count(*) - count(client_id) FROM bank_client
UNION ALL SELECT 'bank_client', 'not_null', 'birth_number', count(*) - count(birth_number) FROM bank_client
UNION ALL SELECT 'bank_client', 'not_null', 'district_id', count(*) - count(district_id) FROM bank_client
UNION ALL SELECT 'disposition' AS table_name, 'primary_key' AS rule, 'disp_id' AS column_name, count(*) - count(DISTINCT disp_id) AS violations FROM disposition
UNION ALL SELECT 'disposition', 'not_null', 'disp_id', count(*) - count(disp_id) FROM disposition
UNION ALL SELECT 'disposition', 'not_null', 'client_id', count(*) - count(client_id) FROM disposition
UNION ALL SELECT 'disposition', 'not_null', 'account_id', count(*) - count(account_id) FROM disposition
UNION ALL SELECT 'disposition', 'not_null', 'type', count(*) - count(type) FROM disposition
UNION ALL SELECT 'card' AS table_name, 'primary_key' AS rule, 'card_id' AS column_name, count(*) - count(DISTINCT card_id) AS violations FROM card
UNION ALL SELECT 'card', 'not_null', 'card_id', count(*) - count(card_id) FROM card
UNION ALL SELECT 'card', 'not_null', 'disp_id', count(*) - count(disp_id) FROM card
UNION ALL SELECT 'card', 'not_null', 'type', count(*) - count(type) FROM card
UNION ALL SELECT 'card', 'not_null', 'issued_date', count(*) - count(issued_date) FROM card
UNION ALL SELECT 'loan' AS table_name, 'primary_key' AS rule, 'loan_id' AS column_name, count(*) - count(DISTINCT loan_id) AS violations FROM loan
UNION ALL SELECT 'loan', 'not_null', 'loan_id', count(*) - count(loan_id) FROM loan
UNION ALL SELECT 'loan', 'not_null', 'account_id', count(*) - count(account_id) FROM loan
UNION ALL SELECT 'loan', 'not_null', 'loan_date', count(*) - count(loan_date) FROM loan
UNION ALL SELECT 'loan', 'not_null', 'amount', count(*) - count(amount) FROM loan
UNION ALL SELECT 'loan', 'not_null', 'duration_months', count(*) - count(duration_months) FROM loan
UNION ALL SELECT 'loan', 'not_null', 'monthly_payment', count(*) - count(monthly_payment) FROM loan
UNION ALL SELECT 'loan', 'not_null', 'status', count(*) - count(status) FROM loan
UNION ALL SELECT 'trans' AS table_name, 'primary_key' AS rule, 'trans_id' AS column_name, count(*) - count(DISTINCT trans_id) AS violations FROM trans
UNION ALL SELECT 'trans', 'not_null', 'trans_id', count(*) - count(trans_id) FROM trans
UNION ALL SELECT 'trans', 'not_null', 'account_id', count(*) - count(account_id) FROM trans
UNION ALL SELECT 'trans', 'not_null', 'trans_date', count(*) - count(trans_date) FROM trans
UNION ALL SELECT 'trans', 'not_null', 'type', count(*) - count(type) FROM trans
UNION ALL SELECT 'trans', 'not_null', 'amount', count(*) - count(amount) FROM trans
UNION ALL SELECT 'trans', 'not_null', 'balance', count(*) - count(balance) FROM trans
UNION ALL SELECT 'income_source' AS table_name, 'primary_key' AS rule, 'income_id' AS column_name, count(*) - count(DISTINCT income_id) AS violations FROM income_source
UNION ALL SELECT 'income_source', 'not_null', 'income_id', count(*) - count(income_id) FROM income_source
UNION ALL SELECT 'income_source', 'not_null', 'customer_id', count(*) - count(customer_id) FROM income_source
UNION ALL SELECT 'income_source', 'not_null', 'income_type', count(*) - count(income_type) FROM income_source
UNION ALL SELECT 'income_source', 'not_null', 'monthly_income', count(*) - count(monthly_income) FROM income_source
UNION ALL SELECT 'income_source', 'not_null', 'effective_date', count(*) - count(effective_date) FROM income_source
UNION ALL SELECT 'loan_product' AS table_name, 'primary_key' AS rule, 'product_id' AS column_name, count(*) - count(DISTINCT product_id) AS violations FROM loan_product
UNION ALL SELECT 'loan_product', 'not_null', 'product_id', count(*) - count(product_id) FROM loan_product
UNION ALL SELECT 'loan_product', 'not_null', 'product_name', count(*) - count(product_name) FROM loan_product
UNION ALL SELECT 'loan_product', 'not_null', 'interest_rate', count(*) - count(interest_rate) FROM loan_product
UNION ALL SELECT 'loan_product', 'not_null', 'min_amount', count(*) - count(min_amount) FROM loan_product
UNION ALL SELECT 'loan_product', 'not_null', 'max_amount', count(*) - count(max_amount) FROM loan_product
UNION ALL SELECT 'loan_product', 'not_null', 'tenor_months', count(*) - count(tenor_months) FROM loan_product
UNION ALL SELECT 'loan_application' AS table_name, 'primary_key' AS rule, 'application_id' AS column_name, count(*) - count(DISTINCT application_id) AS violations FROM loan_application
UNION ALL SELECT 'loan_application', 'not_null', 'application_id', count(*) - count(application_id) FROM loan_application
UNION ALL SELECT 'loan_application', 'not_null', 'customer_id', count(*) - count(customer_id) FROM loan_application
UNION ALL SELECT 'loan_application', 'not_null', 'product_id', count(*) - count(product_id) FROM loan_application
UNION ALL SELECT 'loan_application', 'not_null', 'application_date', count(*) - count(application_date) FROM loan_application
UNION ALL SELECT 'loan_application', 'not_null', 'requested_amount', count(*) - count(requested_amount) FROM loan_application
UNION ALL SELECT 'loan_application', 'not_null', 'status', count(*) - count(status) FROM loan_application
UNION ALL SELECT 'payment_history' AS table_name, 'primary_key' AS rule, 'payment_id' AS column_name, count(*) - count(DISTINCT payment_id) AS violations FROM payment_history
UNION ALL SELECT 'payment_history', 'not_null', 'payment_id', count(*) - count(payment_id) FROM payment_history
UNION ALL SELECT 'payment_history', 'not_null', 'loan_id', count(*) - count(loan_id) FROM payment_history
UNION ALL SELECT 'payment_history', 'not_null', 'due_date', count(*) - count(due_date) FROM payment_history
UNION ALL SELECT 'payment_history', 'not_null', 'amount_due', count(*) - count(amount_due) FROM payment_history
UNION ALL SELECT 'payment_history', 'not_null', 'amount_paid', count(*) - count(amount_paid) FROM payment_history
UNION ALL SELECT 'payment_history', 'not_null', 'status', count(*) - count(status) FROM payment_history
UNION ALL SELECT 'risk_score' AS table_name, 'primary_key' AS rule, 'score_id' AS column_name, count(*) - count(DISTINCT score_id) AS violations FROM risk_score
UNION ALL SELECT 'risk_score', 'not_null', 'score_id', count(*) - count(score_id) FROM risk_score
UNION ALL SELECT 'risk_score', 'not_null', 'customer_id', count(*) - count(customer_id) FROM risk_score
UNION ALL SELECT 'risk_score', 'not_null', 'score_value', count(*) - count(score_value) FROM risk_score
UNION ALL SELECT 'risk_score', 'not_null', 'risk_grade', count(*) - count(risk_grade) FROM risk_score
UNION ALL SELECT 'risk_score', 'not_null', 'score_date', count(*) - count(score_date) FROM risk_score
UNION ALL SELECT 'bank_account', 'foreign_key', 'district_id', count(*) FROM bank_account c WHERE c.district_id IS NOT NULL AND c.district_id NOT IN (SELECT district_id FROM district WHERE district_id IS NOT NULL)
UNION ALL SELECT 'bank_client', 'foreign_key', 'district_id', count(*) FROM bank_client c WHERE c.district_id IS NOT NULL AND c.district_id NOT IN (SELECT district_id FROM district WHERE district_id IS NOT NULL)
UNION ALL SELECT 'disposition', 'foreign_key', 'client_id', count(*) FROM disposition c WHERE c.client_id IS NOT NULL AND c.client_id NOT IN (SELECT client_id FROM bank_client WHERE client_id IS NOT NULL)
UNION ALL SELECT 'disposition', 'foreign_key', 'account_id', count(*) FROM disposition c WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM bank_account WHERE account_id IS NOT NULL)
UNION ALL SELECT 'card', 'foreign_key', 'disp_id', count(*) FROM card c WHERE c.disp_id IS NOT NULL AND c.disp_id NOT IN (SELECT disp_id FROM disposition WHERE disp_id IS NOT NULL)
UNION ALL SELECT 'loan', 'foreign_key', 'account_id', count(*) FROM loan c WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM bank_account WHERE account_id IS NOT NULL)
UNION ALL SELECT 'trans', 'foreign_key', 'account_id', count(*) FROM trans c WHERE c.account_id IS NOT NULL AND c.account_id NOT IN (SELECT account_id FROM bank_account WHERE account_id IS NOT NULL)
UNION ALL SELECT 'income_source', 'foreign_key', 'customer_id', count(*) FROM income_source c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT client_id FROM bank_client WHERE client_id IS NOT NULL)
UNION ALL SELECT 'loan_application', 'foreign_key', 'customer_id', count(*) FROM loan_application c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT client_id FROM bank_client WHERE client_id IS NOT NULL)
UNION ALL SELECT 'loan_application', 'foreign_key', 'product_id', count(*) FROM loan_application c WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM loan_product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'payment_history', 'foreign_key', 'loan_id', count(*) FROM payment_history c WHERE c.loan_id IS NOT NULL AND c.loan_id NOT IN (SELECT loan_id FROM loan WHERE loan_id IS NOT NULL)
UNION ALL SELECT 'risk_score', 'foreign_key', 'customer_id', count(*) FROM risk_score c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT client_id FROM bank_client WHERE client_id IS NOT NULL)
UNION ALL SELECT 'risk_score', 'foreign_key', 'application_id', count(*) FROM risk_score c WHERE c.application_id IS NOT NULL AND c.application_id NOT IN (SELECT application_id FROM loan_application WHERE application_id IS NOT NULL)
UNION ALL SELECT 'loan', 'unique', 'account_id', count(account_id) - count(DISTINCT account_id) FROM loan
UNION ALL SELECT 'bank_account', 'enum', 'frequency', count(*) FILTER (WHERE frequency IS NOT NULL AND frequency NOT IN ('monthly', 'weekly', 'after_transaction')) FROM bank_account
UNION ALL SELECT 'disposition', 'enum', 'type', count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('OWNER', 'DISPONENT')) FROM disposition
UNION ALL SELECT 'card', 'enum', 'type', count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('junior', 'classic', 'gold')) FROM card
UNION ALL SELECT 'loan', 'enum', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('A', 'B', 'C', 'D')) FROM loan
UNION ALL SELECT 'trans', 'enum', 'type', count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('credit', 'withdrawal')) FROM trans
UNION ALL SELECT 'income_source', 'enum', 'income_type', count(*) FILTER (WHERE income_type IS NOT NULL AND income_type NOT IN ('salary', 'business', 'rental', 'other')) FROM income_source
UNION ALL SELECT 'loan_application', 'enum', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('approved', 'rejected', 'pending')) FROM loan_application
UNION ALL SELECT 'payment_history', 'enum', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('on_time', 'late', 'missed')) FROM payment_history
UNION ALL SELECT 'risk_score', 'enum', 'risk_grade', count(*) FILTER (WHERE risk_grade IS NOT NULL AND risk_grade NOT IN ('A', 'B', 'C', 'D', 'E')) FROM risk_score
UNION ALL SELECT 'risk_score', 'range', 'score_value', count(*) FILTER (WHERE score_value < 300 OR score_value > 850) FROM risk_score
UNION ALL SELECT 'income_source', 'range', 'monthly_income', count(*) FILTER (WHERE monthly_income < 0) FROM income_source
