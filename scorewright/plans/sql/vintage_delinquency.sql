-- Loans of each quarter that reached a past-due threshold by each month of 30 days after payout.
WITH e AS ({delinquency_events}),
q AS (SELECT date_trunc('quarter', loan_date)::DATE AS cohort, count(*) AS n_loans, max(loan_date) AS last_date FROM loan GROUP BY 1),
g AS (SELECT cohort, n_loans, t.threshold, m.month FROM q, (VALUES (30), (60), (90), (180)) t(threshold), range(1, 200) m(month) WHERE last_date + (30 * m.month)::INT <= DATE '1998-12-31'),
r AS (SELECT date_trunc('quarter', loan_date)::DATE AS cohort, loan_date, days_past_due, event_date FROM e JOIN loan USING (loan_id))
SELECT *, n_reached / n_loans AS share FROM (SELECT g.cohort, g.threshold, g.month, g.n_loans,
  (SELECT count(*) FROM r WHERE r.cohort = g.cohort AND r.days_past_due = g.threshold AND r.event_date <= r.loan_date + (30 * g.month)::INT) AS n_reached
FROM g)
