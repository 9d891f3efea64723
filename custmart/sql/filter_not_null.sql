SELECT * FROM invoice_payments WHERE paid_amount IS NOT NULL
