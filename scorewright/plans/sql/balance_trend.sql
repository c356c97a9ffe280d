-- Least-squares monthly slope of month-end balances over the absolute mean, per loan window, 4 dp.
WITH ledger AS (SELECT DISTINCT * FROM trans),
win AS (SELECT l.loan_id, t.balance, year(t.trans_date) * 12 + month(t.trans_date) AS x,
          row_number() OVER (PARTITION BY l.loan_id, date_trunc('month', t.trans_date) ORDER BY t.trans_date DESC, t.trans_id DESC) AS k
        FROM loan l JOIN ledger t ON t.account_id = l.account_id
        AND t.trans_date >= l.loan_date - 365 AND t.trans_date < l.loan_date),
m AS (SELECT loan_id, avg(CAST(balance AS DOUBLE)) AS mean,
        CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(CAST(balance AS DOUBLE), CAST(x AS DOUBLE)) END AS slope
      FROM win WHERE k = 1 GROUP BY loan_id)
SELECT loan_id,
  CASE WHEN mean <> 0 THEN sign(slope / abs(mean)) * floor(abs(slope / abs(mean)) * 10000 + 0.5 + 1e-7) / 10000 END AS balance_trend
FROM m
