SELECT account_id, registered_text,
       CASE WHEN regexp_full_match(registered_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
            THEN TRY_CAST(replace(registered_text, 'T', ' ') AS TIMESTAMP) END AS registered_at
FROM registrations
