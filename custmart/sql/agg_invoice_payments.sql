SELECT DISTINCT invoice_id, account_id,
         CAST(coalesce(sum(paid_amount) OVER (PARTITION BY invoice_id), 0) AS DECIMAL(28,2)) AS paid_amount,
         max(paid_on) OVER (PARTITION BY invoice_id) AS last_paid_on
  FROM invoice_payments
  WHERE paid_on >= DATE '2026-06-01' AND paid_on < DATE '2026-07-01'
