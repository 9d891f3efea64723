SELECT invoice_id, account_id, paid_on, paid_amount
FROM invoice_payments
WHERE year(paid_on) || month(paid_on) = '20266'
