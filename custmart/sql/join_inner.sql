SELECT c.account_id, c.name, c.tax_id, r.registered_text
FROM customer_profiles c JOIN registrations r ON c.account_id = r.account_id
