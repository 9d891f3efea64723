SELECT invoice_id, account_id, due_date, invoice_amount FROM invoices
