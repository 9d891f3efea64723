WITH ranked AS (
  SELECT account_id, mobile_phone,
         row_number() OVER (PARTITION BY account_id ORDER BY mobile_phone DESC NULLS LAST) AS rk
  FROM phones
)
SELECT a.account_id, a.mobile_phone AS phone_1, b.mobile_phone AS phone_2
  FROM ranked a LEFT JOIN ranked b ON a.account_id = b.account_id AND b.rk = 2
  WHERE a.rk = 1
