SELECT account_id, name, 'CARD' AS source_system, 'CLIENTE' AS keyword, 'BRASIL' AS country,
       CAST(NULL AS BIGINT) AS tax_check
FROM customer_profiles
