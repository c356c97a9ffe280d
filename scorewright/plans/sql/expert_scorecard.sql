-- Expert score per owner: criteria and composite at 2 dp, round(300 + 5.5 composite), grade on the unrounded value.
WITH c AS ({composite_expert_score}),
s AS (SELECT *, 300.0::DOUBLE + composite_score * 5.5::DOUBLE AS scaled FROM c)
SELECT customer_id,
  sign(payment_behavior_points) * floor(abs(payment_behavior_points) * 100 + 0.5 + 1e-7) / 100 AS payment_behavior_points,
  sign(income_capacity_points) * floor(abs(income_capacity_points) * 100 + 0.5 + 1e-7) / 100 AS income_capacity_points,
  sign(transaction_behavior_points) * floor(abs(transaction_behavior_points) * 100 + 0.5 + 1e-7) / 100 AS transaction_behavior_points,
  sign(account_relationship_points) * floor(abs(account_relationship_points) * 100 + 0.5 + 1e-7) / 100 AS account_relationship_points,
  sign(demographic_points) * floor(abs(demographic_points) * 100 + 0.5 + 1e-7) / 100 AS demographic_points,
  sign(composite_score) * floor(abs(composite_score) * 100 + 0.5 + 1e-7) / 100 AS composite_score,
  CAST(sign(scaled) * floor(abs(scaled) + 0.5 + 1e-7) AS INTEGER) AS calculated_score_value,
  CASE WHEN scaled IS NULL THEN NULL WHEN scaled >= 750 THEN 'A' WHEN scaled >= 680 THEN 'B' WHEN scaled >= 600 THEN 'C'
       WHEN scaled >= 500 THEN 'D' ELSE 'E' END AS calculated_risk_grade,
  DATE '1998-12-31' AS calculated_date
FROM s
