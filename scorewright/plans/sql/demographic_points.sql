-- Demographic points per owner: distance of age from 42 by NTILE(4), latest request's place in its product range by NTILE(4).
WITH cust AS (SELECT DISTINCT client_id AS customer_id FROM disposition WHERE type = 'OWNER'),
c AS (SELECT client_id AS customer_id, trim(birth_number) AS bn, CAST(substr(trim(birth_number), 3, 2) AS INTEGER) AS mm FROM bank_client),
b AS (SELECT customer_id,
        try_strptime('19' || substr(bn, 1, 2) || lpad(CAST(CASE WHEN mm > 50 THEN mm - 50 ELSE mm END AS VARCHAR), 2, '0') || substr(bn, 5, 2), '%Y%m%d')::DATE AS bd FROM c),
ag AS (SELECT cust.customer_id,
         CAST((19981231 - (year(bd) * 10000 + month(bd) * 100 + day(bd))) // 10000 AS INTEGER) AS age FROM cust JOIN b USING (customer_id)),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY application_date DESC, application_id DESC) AS k FROM loan_application) WHERE k = 1),
pos AS (SELECT a.customer_id, CASE WHEN p.max_amount > p.min_amount
          THEN CAST(a.requested_amount - p.min_amount AS DOUBLE) / CAST(p.max_amount - p.min_amount AS DOUBLE) END AS position
        FROM a LEFT JOIN loan_product p USING (product_id)),
j AS (SELECT ag.*, pos.position, abs(ag.age - 42) AS dist FROM ag LEFT JOIN pos USING (customer_id)),
q1 AS (SELECT customer_id, ntile(4) OVER (ORDER BY dist, customer_id) AS q FROM j WHERE dist IS NOT NULL),
q2 AS (SELECT customer_id, ntile(4) OVER (ORDER BY position, customer_id) AS q FROM j WHERE position IS NOT NULL),
r AS (SELECT j.customer_id, j.age, coalesce([100, 70, 40, 10][q1.q], 55) AS pa, j.position, coalesce([100, 70, 40, 10][q2.q], 55) AS pr
      FROM j LEFT JOIN q1 USING (customer_id) LEFT JOIN q2 USING (customer_id))
SELECT customer_id, age, pa AS points_age, position, pr AS points_range, (pa + pr) / 2.0 AS demographic_points FROM r
