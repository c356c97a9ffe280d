-- The five expert criteria per owner and their composite: 0.35/0.25/0.20/0.10/0.10, the last four over 0.65 without payment.
WITH cust AS (SELECT DISTINCT client_id AS customer_id FROM disposition WHERE type = 'OWNER'),
p AS ({payment_behavior_points}),
i AS ({income_capacity_points}),
t AS ({transaction_behavior_points}),
r AS ({account_relationship_points}),
d AS ({demographic_points}),
j AS (SELECT c.customer_id, p.payment_behavior_points, i.income_capacity_points, t.transaction_behavior_points,
        r.account_relationship_points, d.demographic_points
      FROM cust c LEFT JOIN p USING (customer_id) LEFT JOIN i USING (customer_id) LEFT JOIN t USING (customer_id)
      LEFT JOIN r USING (customer_id) LEFT JOIN d USING (customer_id)),
w AS (SELECT *, 0.25::DOUBLE * income_capacity_points + 0.2::DOUBLE * transaction_behavior_points
          + 0.1::DOUBLE * account_relationship_points + 0.1::DOUBLE * demographic_points AS rest FROM j)
SELECT customer_id, payment_behavior_points, income_capacity_points, transaction_behavior_points, account_relationship_points,
  demographic_points,
  CASE WHEN payment_behavior_points IS NULL THEN rest / 0.65::DOUBLE ELSE 0.35::DOUBLE * payment_behavior_points + rest END AS composite_score
FROM w
