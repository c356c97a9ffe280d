-- Balance of every account at the end of each week since it was opened.
SELECT a.account_id, s.snapshot_date,
  (SELECT arg_max(t.balance, (t.trans_date, t.trans_id)) FROM trans t WHERE t.account_id = a.account_id AND t.trans_date <= s.snapshot_date) AS closing_balance
FROM bank_account a
JOIN (SELECT (DATE '1998-12-31' - (7 * i)::INT) AS snapshot_date FROM range(0, 2000) r(i)) s ON s.snapshot_date >= a.open_date
