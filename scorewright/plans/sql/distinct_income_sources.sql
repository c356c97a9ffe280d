-- Distinct (bank or '', partner) pairs of incoming transfers in each loan's window.
WITH ledger AS (SELECT DISTINCT * FROM trans),
win AS (SELECT l.loan_id, t.* FROM loan l JOIN ledger t ON t.account_id = l.account_id
        AND t.trans_date >= l.loan_date - 365 AND t.trans_date < l.loan_date)
SELECT loan_id,
  CAST(count(DISTINCT CASE WHEN nullif(trim(operation), '') = 'transfer_in' AND trim(partner_account) IS NOT NULL
                            AND trim(partner_account) <> '0'
                      THEN [coalesce(trim(bank), ''), trim(partner_account)] END) AS INTEGER) AS income_sources
FROM win GROUP BY loan_id
