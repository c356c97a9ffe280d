-- Loans, bad loans and bad rate per yes/no value of overdrawn-in-window, prior card and joint account.
WITH ledger AS (SELECT DISTINCT * FROM trans),
o AS (SELECT account_id, min(disp_id) AS disp_id FROM disposition WHERE type = 'OWNER' GROUP BY account_id),
u AS (SELECT account_id, count(*) AS n_users FROM disposition GROUP BY account_id),
w AS (SELECT l.loan_id, bool_or(t.balance < 0) AS overdrawn FROM loan l JOIN ledger t ON t.account_id = l.account_id
        AND t.trans_date >= l.loan_date - 365 AND t.trans_date < l.loan_date GROUP BY l.loan_id),
f AS (SELECT l.loan_id, l.status IN ('B', 'D') AS is_bad, w.overdrawn,
        EXISTS (SELECT 1 FROM card c WHERE c.disp_id = o.disp_id AND c.issued_date < l.loan_date) AS has_card, u.n_users > 1 AS joint
      FROM loan l JOIN w USING (loan_id) JOIN o USING (account_id) JOIN u USING (account_id)),
lf AS (SELECT 'overdrawn' AS factor, CASE WHEN overdrawn THEN 'yes' ELSE 'no' END AS value, is_bad FROM f
       UNION ALL SELECT 'has_card', CASE WHEN has_card THEN 'yes' ELSE 'no' END, is_bad FROM f
       UNION ALL SELECT 'joint_account', CASE WHEN joint THEN 'yes' ELSE 'no' END, is_bad FROM f)
SELECT factor, value, count(*) AS n, count(*) FILTER (WHERE is_bad) AS n_bad, count(*) FILTER (WHERE is_bad) / count(*) AS bad_rate
FROM lf GROUP BY factor, value
