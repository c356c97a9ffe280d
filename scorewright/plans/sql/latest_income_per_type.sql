-- Current income per customer and type: newest effective date, then highest income_id.
SELECT customer_id, income_type, income_id, monthly_income, effective_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, income_type ORDER BY effective_date DESC, income_id DESC) AS k FROM income_source) WHERE k = 1
