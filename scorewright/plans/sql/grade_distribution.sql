-- Customers per past grade and decision, from each customer's latest score.
SELECT risk_grade,
  CASE WHEN trim(risk_grade) IN ('A', 'B', 'C') THEN 'approve' WHEN trim(risk_grade) IN ('D', 'E') THEN 'reject' END AS decision,
  count(*) AS n
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score_date DESC, score_id DESC) AS k FROM risk_score) WHERE k = 1
GROUP BY 1, 2
