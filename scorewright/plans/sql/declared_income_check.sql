-- Declared monthly income per customer, credits a month on owned accounts in the year before 1998-12-31, and their ratio.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, income_type ORDER BY effective_date DESC, income_id DESC) AS k FROM income_source) WHERE k = 1),
d AS (SELECT customer_id, CAST(sum(monthly_income) AS DECIMAL(22,2)) AS declared_income FROM cur GROUP BY customer_id),
own AS (SELECT DISTINCT client_id AS customer_id, account_id, open_date FROM disposition JOIN bank_account USING (account_id) WHERE type = 'OWNER'),
a AS (SELECT customer_id, date_diff('day', greatest(min(open_date), DATE '1997-12-31'), DATE '1998-12-31') AS days FROM own GROUP BY customer_id),
t AS (SELECT customer_id, sum(amount) AS credits FROM own JOIN (SELECT DISTINCT trans_id, account_id, amount FROM trans
      WHERE type = 'credit' AND trans_date >= DATE '1997-12-31' AND trans_date < DATE '1998-12-31') USING (account_id) GROUP BY customer_id),
x AS (SELECT customer_id, declared_income, CAST(100 * declared_income AS HUGEINT) AS declared, CASE WHEN days > 0 THEN CAST(days AS HUGEINT) END AS days,
      CAST(100 * coalesce(credits, 0) AS HUGEINT) * 3044 AS money FROM d LEFT JOIN a USING (customer_id) LEFT JOIN t USING (customer_id))
SELECT customer_id, declared_income,
  (200 * money + 10000 * days) // (20000 * days) / 100.0 AS observed_income,
  CASE WHEN declared <> 0 THEN (20000 * money + 100 * days * declared) // (200 * days * declared) / 10000.0 END AS coverage
FROM x
