WITH payments AS (
  SELECT DISTINCT invoice_id, account_id,
         CAST(coalesce(sum(paid_amount) OVER (PARTITION BY invoice_id), 0) AS DECIMAL(28,2)) AS paid_amount,
         max(paid_on) OVER (PARTITION BY invoice_id) AS last_paid_on
  FROM invoice_payments
  WHERE paid_on >= DATE '2026-06-01' AND paid_on < DATE '2026-07-01'
)
SELECT i.invoice_id, i.account_id, i.due_date, i.active_code, i.sms_code, i.invoice_amount,
       p.paid_amount, p.last_paid_on
FROM invoices i
LEFT JOIN payments p ON i.invoice_id = p.invoice_id AND i.account_id = p.account_id
WHERE i.due_date >= DATE '2026-06-01' AND i.due_date < DATE '2026-07-01'
