-- The point-in-time feature table: one row per loan with an account, an owner with a home district and a non-empty window.
WITH ledger AS (SELECT DISTINCT * FROM trans),
a AS (SELECT l.*, b.open_date FROM loan l JOIN bank_account b USING (account_id)),
sp AS (SELECT loan_id, CASE WHEN row_number() OVER (ORDER BY loan_date, loan_id) <= (count(*) OVER () * 7) // 10 THEN 'train' ELSE 'test' END AS split FROM a),
win AS (SELECT a.loan_id, t.* FROM a JOIN ledger t ON t.account_id = a.account_id AND t.trans_date >= a.loan_date - 365 AND t.trans_date < a.loan_date),
agg AS (SELECT loan_id,
          CAST(count(*) FILTER (WHERE nullif(trim(k_symbol), '') = 'penalty_interest') AS INTEGER) AS penalty_events,
          CAST(count(*) FILTER (WHERE balance < 0) AS INTEGER) AS negative_balance_events,
          min(balance) AS min_balance, min(trans_date) AS first_trans_date, max(trans_date) AS last_trans_date,
          sum(amount) FILTER (WHERE type = 'credit') AS credits,
          sum(amount) FILTER (WHERE type = 'withdrawal') AS withdrawals,
          CAST(count(DISTINCT CASE WHEN nullif(trim(operation), '') = 'transfer_in' AND trim(partner_account) IS NOT NULL AND trim(partner_account) <> '0'
                              THEN [coalesce(trim(bank), ''), trim(partner_account)] END) AS INTEGER) AS income_sources
        FROM win GROUP BY loan_id),
me AS (SELECT loan_id, balance, year(trans_date) * 12 + month(trans_date) AS x,
         row_number() OVER (PARTITION BY loan_id, date_trunc('month', trans_date) ORDER BY trans_date DESC, trans_id DESC) AS k FROM win),
shape AS (SELECT loan_id, count(*) AS months, avg(CAST(balance AS DOUBLE)) AS mean,
            CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(CAST(balance AS DOUBLE)) END AS sd,
            CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(CAST(balance AS DOUBLE), CAST(x AS DOUBLE)) END AS slope
          FROM me WHERE k = 1 GROUP BY loan_id),
o AS (SELECT account_id, arg_min(disp_id, disp_id) AS disp_id, arg_min(client_id, disp_id) AS client_id FROM disposition WHERE type = 'OWNER' GROUP BY account_id),
u AS (SELECT account_id, count(*) AS n_users FROM disposition GROUP BY account_id),
c AS (SELECT client_id, district_id, trim(birth_number) AS bn, CAST(substr(trim(birth_number), 3, 2) AS INTEGER) AS mm FROM bank_client),
bd AS (SELECT client_id, district_id,
         try_strptime('19' || substr(bn, 1, 2) || lpad(CAST(CASE WHEN mm > 50 THEN mm - 50 ELSE mm END AS VARCHAR), 2, '0') || substr(bn, 5, 2), '%Y%m%d')::DATE AS birth_date FROM c),
base AS (
  SELECT a.*, sp.split, agg.*, shape.mean, shape.sd, shape.slope, o.disp_id AS owner_disp, bd.birth_date, bd.district_id AS home_district,
    date_diff('day', greatest(a.open_date, a.loan_date - 365), a.loan_date) AS d,
    date_diff('day', a.open_date, a.loan_date) AS h,
    CASE WHEN u.n_users > 1 THEN 1 ELSE 0 END AS joint_account
  FROM a JOIN sp USING (loan_id) JOIN agg USING (loan_id) JOIN shape USING (loan_id)
  JOIN o ON o.account_id = a.account_id JOIN u ON u.account_id = a.account_id
  JOIN bd ON bd.client_id = o.client_id
  WHERE bd.district_id IN (SELECT district_id FROM district))
SELECT b.loan_id, b.account_id, b.loan_date, b.status IN ('B', 'D') AS is_bad, b.status, b.split, b.first_trans_date, b.last_trans_date,
  sign(b.d) * ((2 * abs(CAST(b.d AS HUGEINT)) * 10000 + 3044) // (2 * 3044)) / 100.0 AS months_observed,
  sign(b.h) * ((2 * abs(CAST(b.h AS HUGEINT)) * 1000 + 3044) // (2 * 3044)) / 10.0 AS history_months,
  b.penalty_events, b.negative_balance_events,
  CASE WHEN b.d <= 0 THEN NULL WHEN b.credits IS NULL OR b.credits <= 0 THEN 0.0
       ELSE ((2 * CAST(round(b.credits * 100) AS HUGEINT) * 3044 * 100 + b.d * 10000) // (2 * b.d * 10000)) / 100.0 END AS monthly_inflow,
  b.income_sources,
  CASE WHEN b.d > 0 AND b.credits > 0 THEN ((2 * CAST(round(b.monthly_payment * 100) AS HUGEINT) * b.d * 100 * 10000 + CAST(round(b.credits * 100) AS HUGEINT) * 3044)
       // (2 * CAST(round(b.credits * 100) AS HUGEINT) * 3044)) / 10000.0 END AS dti,
  b.min_balance,
  CASE WHEN b.mean > 0 THEN sign(b.sd / b.mean) * floor(abs(b.sd / b.mean) * 10000 + 0.5 + 1e-7) / 10000 END AS balance_volatility,
  CASE WHEN b.mean <> 0 THEN sign(b.slope / abs(b.mean)) * floor(abs(b.slope / abs(b.mean)) * 10000 + 0.5 + 1e-7) / 10000 END AS balance_trend,
  CASE WHEN b.d > 0 AND b.credits > 0 THEN ((2 * CAST(round(coalesce(b.withdrawals, 0) * 100) AS HUGEINT) * 10000 + CAST(round(b.credits * 100) AS HUGEINT))
       // (2 * CAST(round(b.credits * 100) AS HUGEINT))) / 10000.0 END AS spend_to_income,
  CASE WHEN EXISTS (SELECT 1 FROM card k WHERE k.disp_id = b.owner_disp AND k.issued_date < b.loan_date) THEN 1 ELSE 0 END AS has_card,
  b.joint_account,
  CAST(((year(b.loan_date) * 10000 + month(b.loan_date) * 100 + day(b.loan_date)) - (year(b.birth_date) * 10000 + month(b.birth_date) * 100 + day(b.birth_date))) // 10000 AS INTEGER) AS age_at_loan,
  (SELECT coalesce(unemployment_96, unemployment_95) FROM district x WHERE x.district_id = b.home_district) AS district_unemployment,
  b.amount, b.duration_months, b.monthly_payment
FROM base b
