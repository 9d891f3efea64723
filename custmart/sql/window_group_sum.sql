SELECT invoice_id, account_id, paid_on, paid_amount,
       CAST(coalesce(sum(paid_amount) OVER (PARTITION BY invoice_id), 0) AS DECIMAL(28,2)) AS invoice_total
FROM invoice_payments
