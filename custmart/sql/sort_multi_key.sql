SELECT CAST(row_number() OVER (ORDER BY account_id ASC NULLS LAST, mobile_phone DESC NULLS LAST) AS BIGINT) AS position,
       account_id, mobile_phone
FROM phones
