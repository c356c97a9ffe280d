-- Loans with an account numbered by (loan_date, loan_id); the first floor(7n/10) are train.
WITH a AS (SELECT l.loan_id, l.loan_date FROM loan l JOIN bank_account b USING (account_id)),
n AS (SELECT loan_id, loan_date, row_number() OVER (ORDER BY loan_date, loan_id) AS rnk, count(*) OVER () AS n FROM a)
SELECT loan_id, loan_date, CASE WHEN rnk <= (n * 7) // 10 THEN 'train' ELSE 'test' END AS split, CAST(rnk AS BIGINT) AS rank
FROM n
