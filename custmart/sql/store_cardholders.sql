WITH listed AS (
  SELECT DISTINCT store_code, store_tax_id FROM stores WHERE import_code = 'S'
), opened AS (
  SELECT DISTINCT s.store_code, a.account_id, a.card_status
  FROM listed s JOIN accounts a ON a.origin_store_tax_id = s.store_tax_id
), approved AS (
  SELECT DISTINCT * FROM card_purchases WHERE status = 'A'
), spent AS (
  SELECT o.store_code, count(DISTINCT o.account_id) AS buyers, sum(p.amount) AS total,
         sum(p.amount) FILTER (p.store_code = o.store_code) AS home
  FROM opened o JOIN approved p ON p.account_id = o.account_id GROUP BY o.store_code
)
SELECT s.store_code, s.store_tax_id,
       (SELECT count(*) FROM opened o WHERE o.store_code = s.store_code) AS accounts,
       (SELECT count(*) FROM opened o WHERE o.store_code = s.store_code AND card_status = 'ACTIVE') AS active_accounts,
       coalesce(buyers, 0) AS buying_accounts, coalesce(total, 0) AS purchase_amount, coalesce(home, 0) AS home_amount
FROM listed s LEFT JOIN spent USING (store_code)
