SELECT account_id, tax_id,
       CASE WHEN regexp_full_match(tax_id, '[0-9]{3,}') THEN CAST(substr(tax_id, 1, length(tax_id) - 2) AS BIGINT) END AS tax_base,
       CASE WHEN regexp_full_match(tax_id, '[0-9]{3,}') THEN CAST(right(tax_id, 2) AS BIGINT) END AS tax_check
FROM customer_profiles
