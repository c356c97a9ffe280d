-- Loans per status and whether the status counts as bad.
SELECT status, count(*) AS n, status IN ('B', 'D') AS is_bad FROM loan GROUP BY status
