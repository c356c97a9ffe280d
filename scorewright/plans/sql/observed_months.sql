-- Months of history in each loan's window (2 dp) and account age at the loan (1 dp), exact half-away rounding.
WITH a AS (
  SELECT l.loan_id,
         date_diff('day', greatest(b.open_date, l.loan_date - 365), l.loan_date) AS m_days,
         date_diff('day', b.open_date, l.loan_date) AS h_days
  FROM loan l JOIN bank_account b USING (account_id))
SELECT loan_id,
  sign(m_days) * ((2 * abs(CAST(m_days AS HUGEINT)) * 100 * 100 + 3044) // (2 * 3044)) / 100.0 AS months_observed,
  sign(h_days) * ((2 * abs(CAST(h_days AS HUGEINT)) * 100 * 10 + 3044) // (2 * 3044)) / 10.0 AS history_months
FROM a
