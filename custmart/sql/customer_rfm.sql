WITH buyers AS (
  SELECT a.tax_id AS person_id, DATE '2026-06-15' - max(CAST(p.sold_at AS DATE)) AS recency_days,
         count(*) AS purchases, sum(p.amount) AS amount
  FROM (SELECT DISTINCT account_id, tax_id FROM accounts) a
  JOIN (SELECT DISTINCT * FROM card_purchases WHERE status = 'A' AND sold_at < DATE '2026-06-16') p USING (account_id)
  GROUP BY a.tax_id
), scored AS (
  SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r,
         1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS f,
         1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS m
  FROM buyers
)
SELECT person_id, recency_days, purchases, amount, r AS recency_score, f AS frequency_score, m AS amount_score,
       concat(r, f, m) AS segment
FROM scored
