SELECT tax_id, account_id, name FROM customer_profiles
