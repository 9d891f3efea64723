SELECT account_id, review_status, tax_id, education, marital_status, address_extra, signup_text
FROM customer_profiles
