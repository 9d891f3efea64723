SELECT a.* FROM accounts a JOIN card_products p ON a.product_id = p.product_id
