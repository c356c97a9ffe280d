-- One event per past-due threshold (30, 60, 90, 180) reached by the oldest missed instalment.
WITH p AS (SELECT DISTINCT * FROM payment_history WHERE due_date <= DATE '1998-12-31'),
g AS (SELECT loan_id, min(due_date) FILTER (WHERE status = 'missed') AS first_missed FROM p GROUP BY loan_id),
t(t, event_type) AS (VALUES (30, '30dpd'), (60, '60dpd'), (90, '90dpd'), (180, 'write_off'))
SELECT g.loan_id, t.t AS days_past_due, g.first_missed + t.t AS event_date, t.event_type
FROM g JOIN loan l USING (loan_id), t
WHERE g.first_missed IS NOT NULL AND date_diff('day', g.first_missed, DATE '1998-12-31') >= t.t
