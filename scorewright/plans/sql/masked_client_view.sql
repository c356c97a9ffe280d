-- Clients with the birth number masked to its two year digits.
SELECT client_id, district_id, substr(trim(birth_number), 1, 2) || '****' AS masked_birth_number,
  CAST(1900 + TRY_CAST(substr(trim(birth_number), 1, 2) AS INTEGER) AS INTEGER) AS birth_year
FROM bank_client
