SELECT s.store_code, CAST(date_trunc('month', p.sold_at) AS DATE) AS month, s.store_tax_id,
       count(*) AS purchases, count(DISTINCT p.account_id) AS accounts, sum(p.amount) AS amount
FROM (SELECT DISTINCT * FROM card_purchases WHERE status = 'A' AND sold_at IS NOT NULL) p
JOIN (SELECT DISTINCT store_code, store_tax_id FROM stores WHERE import_code = 'S') s ON p.store_code = s.store_code
GROUP BY ALL
