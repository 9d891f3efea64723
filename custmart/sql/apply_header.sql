SELECT account_id AS id, mobile_phone AS mobile, home_phone AS home FROM phones
