-- Grade, decision and payout date of each application from its latest linked score.
SELECT a.application_id, s.score_id, s.score_value,
  CASE WHEN s.score_value >= 750 THEN 'A' WHEN s.score_value >= 680 THEN 'B' WHEN s.score_value >= 600 THEN 'C' WHEN s.score_value >= 500 THEN 'D' ELSE 'E' END AS grade,
  CASE WHEN s.score_value >= 600 THEN 'approved' ELSE 'rejected' END AS decision,
  CASE WHEN s.score_value >= 600 THEN a.application_date + 5 END AS payout_date
FROM loan_application a
JOIN (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY score_date DESC, score_id DESC) AS k
      FROM risk_score WHERE application_id IS NOT NULL) s ON s.application_id = a.application_id AND s.k = 1
