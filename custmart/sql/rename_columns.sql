SELECT account_id, registered_text AS registered_raw FROM registrations
