-- Ledger points per owner: activity distance from the median, spend over income, month-end balance slope, each by NTILE(4).
WITH ledger AS (SELECT DISTINCT * FROM trans),
o AS (SELECT client_id AS customer_id, account_id FROM disposition WHERE type = 'OWNER'),
r AS (SELECT o.customer_id, t.*, CAST(date_trunc('month', t.trans_date) AS DATE) AS month,
        row_number() OVER (PARTITION BY o.customer_id, t.account_id, date_trunc('month', t.trans_date) ORDER BY t.trans_date DESC, t.trans_id DESC) AS k
      FROM ledger t JOIN o USING (account_id)),
agg AS (SELECT customer_id, count(*) * 1.0 / count(DISTINCT month) AS activity,
          sum(amount) FILTER (WHERE type = 'credit') AS cr, sum(amount) FILTER (WHERE type = 'withdrawal') AS wd FROM r GROUP BY customer_id),
sl0 AS (SELECT customer_id, regr_slope(CAST(balance AS DOUBLE), CAST(epoch(last_day(month)) AS DOUBLE)) AS s FROM r WHERE k = 1 GROUP BY customer_id),
sl AS (SELECT customer_id, CASE WHEN isnan(s) THEN NULL ELSE s END AS slope FROM sl0),
j AS (SELECT agg.customer_id, activity,
        CASE WHEN cr > 0 THEN CAST(coalesce(wd, 0) AS DOUBLE) / CAST(cr AS DOUBLE) END AS spend_ratio, sl.slope
      FROM agg JOIN sl USING (customer_id)),
m AS (SELECT quantile_cont(activity, 0.5) AS med FROM j),
d AS (SELECT j.*, abs(activity - m.med) AS dist FROM j, m),
q1 AS (SELECT customer_id, ntile(4) OVER (ORDER BY dist, customer_id) AS q FROM d),
q2 AS (SELECT customer_id, ntile(4) OVER (ORDER BY spend_ratio, customer_id) AS q FROM d WHERE spend_ratio IS NOT NULL),
q3 AS (SELECT customer_id, ntile(4) OVER (ORDER BY slope, customer_id) AS q FROM d WHERE slope IS NOT NULL),
x AS (SELECT d.customer_id, d.activity, d.spend_ratio, d.slope, [100, 70, 40, 10][q1.q] AS pa,
        coalesce([100, 70, 40, 10][q2.q], 55) AS ps, coalesce([10, 40, 70, 100][q3.q], 55) AS pl
      FROM d JOIN q1 USING (customer_id) LEFT JOIN q2 USING (customer_id) LEFT JOIN q3 USING (customer_id))
SELECT customer_id, activity, spend_ratio, slope, pa AS points_activity, ps AS points_spend, pl AS points_slope,
  (pa + ps + pl) / 3.0 AS transaction_behavior_points
FROM x
