WITH issued AS (
  SELECT dense_rank() OVER (ORDER BY account_id, due_date, active_code, sms_code, invoice_amount) AS invoice, *
  FROM (SELECT DISTINCT * FROM invoices)
), paid AS (
  SELECT i.invoice, sum(p.paid_amount) AS paid
  FROM issued i JOIN invoice_payments p ON p.invoice_id = i.invoice_id AND p.paid_on <= DATE '2026-06-15'
  GROUP BY i.invoice
), owed AS (
  SELECT DISTINCT i.invoice, account_id, due_date, DATE '2026-06-15' - due_date AS days,
         invoice_amount - coalesce(paid, 0) AS balance
  FROM issued i LEFT JOIN paid USING (invoice)
  WHERE due_date < DATE '2026-06-15' AND invoice_amount - coalesce(paid, 0) > 0
)
SELECT account_id, count(*) AS overdue_invoices, min(due_date) AS oldest_due_date,
       coalesce(sum(balance) FILTER (days <= 30), 0) AS balance_1_30,
       coalesce(sum(balance) FILTER (days BETWEEN 31 AND 60), 0) AS balance_31_60,
       coalesce(sum(balance) FILTER (days BETWEEN 61 AND 90), 0) AS balance_61_90,
       coalesce(sum(balance) FILTER (days > 90), 0) AS balance_over_90, sum(balance) AS total_balance
FROM owed GROUP BY account_id
