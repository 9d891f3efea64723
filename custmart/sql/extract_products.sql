SELECT product_name, product_id, min_billing FROM card_products
