WITH ranked AS (
  SELECT account_id, mobile_phone,
         row_number() OVER (PARTITION BY account_id ORDER BY mobile_phone DESC NULLS LAST) AS rk
  FROM phones
), pairs AS (
  SELECT a.account_id, a.mobile_phone AS phone_1, b.mobile_phone AS phone_2
  FROM ranked a LEFT JOIN ranked b ON a.account_id = b.account_id AND b.rk = 2
  WHERE a.rk = 1
)
SELECT account_id,
       CASE WHEN length(phone_1) >= 11 THEN substr(phone_1, 1, 2) ELSE '' END AS phone1_area,
       CASE WHEN length(phone_1) >= 11 THEN substr(phone_1, 3) ELSE '' END AS phone1_number,
       CASE WHEN length(phone_2) >= 11 THEN substr(phone_2, 1, 2) ELSE '' END AS phone2_area,
       CASE WHEN length(phone_2) >= 11 THEN substr(phone_2, 3) ELSE '' END AS phone2_number
FROM pairs
