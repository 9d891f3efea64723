SELECT invoice_id, account_id, paid_on, paid_amount,
       max(paid_on) OVER (PARTITION BY invoice_id) AS invoice_last_paid_on
FROM invoice_payments
