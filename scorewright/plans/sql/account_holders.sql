-- Each OWNER disposition with its account's number of users and joint flag.
WITH u AS (SELECT account_id, count(*) AS n_users FROM disposition GROUP BY account_id)
SELECT d.account_id, d.disp_id, d.client_id, CAST(u.n_users AS INTEGER) AS n_users,
  CASE WHEN u.n_users > 1 THEN 1 ELSE 0 END AS joint_account
FROM disposition d JOIN u USING (account_id) WHERE d.type = 'OWNER'
