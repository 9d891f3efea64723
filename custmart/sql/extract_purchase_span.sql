SELECT account_id, max(sold_at) AS last_purchase_at, min(sold_at) AS first_purchase_at
FROM card_purchases WHERE status = 'A' GROUP BY account_id
