-- 1 when the owner's disposition (lowest OWNER disp_id) had a card issued before the loan date.
WITH o AS (SELECT account_id, min(disp_id) AS disp_id FROM disposition WHERE type = 'OWNER' GROUP BY account_id)
SELECT l.loan_id,
  CASE WHEN EXISTS (SELECT 1 FROM card c WHERE c.disp_id = o.disp_id AND c.issued_date < l.loan_date) THEN 1 ELSE 0 END AS has_card
FROM loan l JOIN o USING (account_id)
