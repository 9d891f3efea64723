WITH holders AS (
  SELECT DISTINCT * FROM accounts
), bought AS (
  SELECT h.tax_id, count(*) AS purchases, sum(p.amount) AS amount, min(p.sold_at) AS first, max(p.sold_at) AS last
  FROM holders h JOIN (SELECT DISTINCT * FROM card_purchases WHERE status = 'A') p USING (account_id)
  GROUP BY h.tax_id
), insured AS (
  SELECT answer AS tax_id, product_code FROM policy_answers JOIN insurance_policies USING (policy_id)
  WHERE field_code = 'holder.tax_id' AND status IN ('ACTIVE', 'PENDING', 'INCONSISTENT')
    AND product_code IN ('1', '2', '3', '4', '5')
), persons AS (
  SELECT tax_id, count(*) AS account_count, coalesce(sum(account_limit), 0) AS account_limit,
         coalesce(sum(open_invoice_amount), 0) AS open_invoice_amount, max(days_overdue) AS days_overdue,
         max(CAST(account_id IN (SELECT account_id FROM instalment_plans WHERE status = 'A') AS INT)) AS has_plan
  FROM holders GROUP BY tax_id
)
SELECT p.tax_id AS person_id, account_count, account_limit, open_invoice_amount, days_overdue,
       coalesce(purchases, 0) AS purchase_count, coalesce(amount, 0) AS purchase_amount,
       first AS first_purchase_at, last AS last_purchase_at,
       CAST(p.tax_id IN (SELECT tax_id FROM insured WHERE tax_id IS NOT NULL) AS INT) AS has_insurance,
       CAST(p.tax_id IN (SELECT tax_id FROM insured WHERE tax_id IS NOT NULL AND product_code = '3') AS INT) AS has_dental,
       CAST(p.tax_id IN (SELECT tax_id FROM insured WHERE tax_id IS NOT NULL AND product_code IN ('1', '2')) AS INT)
         AS has_invoice_protection,
       has_plan AS has_instalment_plan
FROM persons p LEFT JOIN bought b ON b.tax_id = p.tax_id
