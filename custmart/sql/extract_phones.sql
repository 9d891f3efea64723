SELECT account_id, mobile_phone FROM phones
