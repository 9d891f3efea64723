SELECT account_id, tax_id, account_status, card_status, block_reason, product_id, product_name,
       days_overdue, account_limit, open_invoice_amount, income, origin_store_tax_id, origin_store
FROM accounts
