-- Two-way (A-C approve) and three-way (C to review) decisions of the trimmed past grade.
SELECT score_id, risk_grade,
  CASE WHEN trim(risk_grade) IN ('A', 'B', 'C') THEN 'approve' WHEN trim(risk_grade) IN ('D', 'E') THEN 'reject' END AS decision_two_way,
  CASE WHEN trim(risk_grade) IN ('A', 'B') THEN 'approve' WHEN trim(risk_grade) = 'C' THEN 'review' WHEN trim(risk_grade) IN ('D', 'E') THEN 'reject' END AS decision_three_way
FROM risk_score
