-- Owner's birth date, gender, completed years at the loan and home-district unemployment (1996, else 1995).
WITH o AS (SELECT account_id, arg_min(client_id, disp_id) AS client_id FROM disposition WHERE type = 'OWNER' GROUP BY account_id),
c AS (SELECT client_id, district_id, trim(birth_number) AS bn,
        CAST(substr(trim(birth_number), 3, 2) AS INTEGER) AS mm FROM bank_client),
b AS (SELECT client_id, district_id,
        try_strptime('19' || substr(bn, 1, 2) || lpad(CAST(CASE WHEN mm > 50 THEN mm - 50 ELSE mm END AS VARCHAR), 2, '0') || substr(bn, 5, 2), '%Y%m%d')::DATE AS birth_date,
        CASE WHEN mm > 50 THEN 'F' ELSE 'M' END AS gender FROM c)
SELECT l.loan_id, b.birth_date, b.gender,
  CAST(((year(l.loan_date) * 10000 + month(l.loan_date) * 100 + day(l.loan_date))
      - (year(b.birth_date) * 10000 + month(b.birth_date) * 100 + day(b.birth_date))) // 10000 AS INTEGER) AS age_at_loan,
  coalesce(d.unemployment_96, d.unemployment_95) AS district_unemployment
FROM loan l JOIN o USING (account_id) LEFT JOIN b USING (client_id) LEFT JOIN district d ON d.district_id = b.district_id
