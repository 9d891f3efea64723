WITH codes AS (
  SELECT DISTINCT CAST(lpad(digits, 8, '0') AS INTEGER) AS postal_code
  FROM (SELECT regexp_replace(postal_code, '[^0-9]', '', 'g') AS digits FROM customer_profiles) d
  WHERE length(digits) BETWEEN 1 AND 8
)
SELECT c.postal_code, min(p.city_id) AS city_id
FROM codes c
LEFT JOIN postal_cities p ON p.municipality_code IS NOT NULL AND c.postal_code BETWEEN p.range_start AND p.range_end
GROUP BY c.postal_code
