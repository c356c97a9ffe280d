-- Each customer's newest past score dated on or before 1998-12-31, ties by highest score_id.
SELECT customer_id, score_id, score_value, risk_grade, score_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score_date DESC, score_id DESC) AS k
  FROM risk_score WHERE score_date <= DATE '1998-12-31') WHERE k = 1
