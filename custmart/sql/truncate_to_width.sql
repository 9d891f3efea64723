SELECT account_id, substr(district, 1, 50) AS district, substr(street, 1, 80) AS street,
       substr(city, 1, 30) AS city
FROM customer_profiles
