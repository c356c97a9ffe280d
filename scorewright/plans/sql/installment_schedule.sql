-- Instalments j = 1..duration due 30 j days after the loan date, up to 1998-12-31, amount rounded half away.
SELECT l.loan_id, CAST(j.i AS INTEGER) AS installment, l.loan_date + CAST(30 * j.i AS INTEGER) AS due_date,
  CAST(((2 * CAST(round(l.amount * 100) AS HUGEINT) + l.duration_months) // (2 * l.duration_months)) / 100.0 AS DECIMAL(12,2)) AS amount_due
FROM loan l, range(1, 1000) j(i)
WHERE j.i <= l.duration_months AND l.loan_date + CAST(30 * j.i AS INTEGER) <= DATE '1998-12-31'
