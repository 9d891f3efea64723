SELECT i.invoice_id, i.account_id, i.due_date, a.product_id,
       CASE WHEN a.account_id IS NULL THEN 'unknown_account' ELSE 'product_not_listed' END AS reason
FROM invoices i
LEFT JOIN (SELECT DISTINCT account_id, product_id FROM accounts) a ON a.account_id = i.account_id
WHERE i.due_date >= DATE '2026-06-01' AND i.due_date < DATE '2026-07-01'
  AND (a.account_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM card_products p WHERE p.product_id = a.product_id))
