SELECT invoice_id, account_id, due_date, active_code, sms_code, invoice_amount
FROM invoices
WHERE year(due_date) || month(due_date) = '20266'
