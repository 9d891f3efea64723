SELECT registered_text, account_id FROM registrations
