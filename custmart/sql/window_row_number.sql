SELECT account_id, mobile_phone,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY mobile_phone DESC NULLS LAST) AS INTEGER) AS phone_rank
FROM phones
