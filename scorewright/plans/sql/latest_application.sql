-- Each customer's newest application: newest date, then highest application_id.
SELECT customer_id, application_id, product_id, application_date, requested_amount, status FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY application_date DESC, application_id DESC) AS k FROM loan_application) WHERE k = 1
