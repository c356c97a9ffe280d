-- Monthly inflow (2 dp), payment-to-income and spend-to-income (4 dp) from each loan's window, exact rounding on cents and days.
WITH ledger AS (SELECT DISTINCT * FROM trans),
a AS (SELECT l.*, date_diff('day', greatest(b.open_date, l.loan_date - 365), l.loan_date) AS d
      FROM loan l JOIN bank_account b USING (account_id)),
w AS (SELECT a.loan_id, a.d, a.monthly_payment,
        sum(t.amount) FILTER (WHERE t.type = 'credit') AS credits,
        sum(t.amount) FILTER (WHERE t.type = 'withdrawal') AS withdrawals
      FROM a JOIN ledger t ON t.account_id = a.account_id AND t.trans_date >= a.loan_date - 365 AND t.trans_date < a.loan_date
      GROUP BY a.loan_id, a.d, a.monthly_payment),
c AS (SELECT loan_id, d, CAST(round(credits * 100) AS HUGEINT) AS c, CAST(round(coalesce(withdrawals, 0) * 100) AS HUGEINT) AS w,
             CAST(round(monthly_payment * 100) AS HUGEINT) AS p, credits FROM w)
SELECT loan_id,
  CASE WHEN d <= 0 THEN NULL WHEN credits IS NULL OR credits <= 0 THEN 0.0
       ELSE ((2 * c * 3044 * 100 + d * 10000) // (2 * d * 10000)) / 100.0 END AS monthly_inflow,
  CASE WHEN d > 0 AND credits > 0 THEN ((2 * p * d * 100 * 10000 + c * 3044) // (2 * c * 3044)) / 10000.0 END AS dti,
  CASE WHEN d > 0 AND credits > 0 THEN ((2 * w * 10000 + c) // (2 * c)) / 10000.0 END AS spend_to_income
FROM c
