SELECT invoice_id, account_id,
       CAST(CASE WHEN sms_code = 'S' THEN 1 ELSE 0 END AS INTEGER) AS has_sms,
       CAST(CASE WHEN active_code = 'S' THEN 1 ELSE 0 END AS INTEGER) AS is_invoice_active
FROM invoices
