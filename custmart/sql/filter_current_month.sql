SELECT * FROM card_purchases
WHERE sold_at >= TIMESTAMP '2026-06-01 00:00:00' AND sold_at < TIMESTAMP '2026-07-01 00:00:00'
