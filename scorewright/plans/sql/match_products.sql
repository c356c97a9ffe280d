-- Nearest-tenor product per loan (lowest product_id on a tie) and the amount clamped to its range.
SELECT loan_id, product_id, CAST(gap AS INTEGER) AS tenor_gap,
  CAST(least(greatest(amount, min_amount), max_amount) AS DECIMAL(12,2)) AS clamped_amount
FROM (SELECT l.loan_id, l.amount, p.product_id, p.min_amount, p.max_amount, abs(p.tenor_months - l.duration_months) AS gap,
        row_number() OVER (PARTITION BY l.loan_id ORDER BY abs(p.tenor_months - l.duration_months), p.product_id) AS k
      FROM loan l, loan_product p) WHERE k = 1
