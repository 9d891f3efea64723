SELECT CAST(NULL AS BIGINT) AS queue_id, 'CARD' AS source_system, name AS legal_name,
         name AS trade_name, email, 'CLIENTE' AS keyword, 'BRASIL' AS country, state, district,
         street, postal_code, street_number, tax_id, CAST(NULL AS BIGINT) AS tax_check,
         birth_text, 'CARD' AS origin, 'LAKE' AS created_by, sex, city, person_type,
         identity_number, account_id, 'I' AS integration_type, 'F' AS integration_status
  FROM customer_profiles
