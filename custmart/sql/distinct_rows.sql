SELECT DISTINCT invoice_id, account_id, paid_on, paid_amount FROM invoice_payments
