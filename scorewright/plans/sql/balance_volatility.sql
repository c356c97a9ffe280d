-- Sample standard deviation over mean of month-end balances per loan window, 4 dp; NULL when the mean is not positive.
WITH ledger AS (SELECT DISTINCT * FROM trans),
win AS (SELECT l.loan_id, t.balance,
          row_number() OVER (PARTITION BY l.loan_id, date_trunc('month', t.trans_date) ORDER BY t.trans_date DESC, t.trans_id DESC) AS k
        FROM loan l JOIN ledger t ON t.account_id = l.account_id
        AND t.trans_date >= l.loan_date - 365 AND t.trans_date < l.loan_date),
m AS (SELECT loan_id, count(*) AS months, avg(CAST(balance AS DOUBLE)) AS mean,
        CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(CAST(balance AS DOUBLE)) END AS sd
      FROM win WHERE k = 1 GROUP BY loan_id)
SELECT loan_id, CAST(months AS INTEGER) AS months,
  CASE WHEN mean > 0 THEN sign(sd / mean) * floor(abs(sd / mean) * 10000 + 0.5 + 1e-7) / 10000 END AS balance_volatility
FROM m
