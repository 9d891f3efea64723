SELECT CAST(999 + row_number() OVER (ORDER BY account_id ASC NULLS FIRST, registered_text ASC NULLS FIRST) AS BIGINT) AS queue_id,
       account_id, registered_text
FROM registrations
