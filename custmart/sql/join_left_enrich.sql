SELECT a.account_id, a.tax_id, a.account_limit, l.total_limit, l.used_limit, l.available_limit
FROM accounts a LEFT JOIN credit_limits l ON a.account_id = l.account_id
