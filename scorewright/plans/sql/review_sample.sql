-- The twenty loans with the smallest loan_id.
SELECT * FROM loan ORDER BY loan_id LIMIT 20
