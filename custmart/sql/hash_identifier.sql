SELECT account_id, tax_id, upper(md5(tax_id)) AS person_key FROM accounts
