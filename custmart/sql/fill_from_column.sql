SELECT a.account_id, coalesce(CAST(l.total_limit AS DOUBLE), CAST(a.account_limit AS DOUBLE)) AS total_limit
FROM accounts a LEFT JOIN credit_limits l ON a.account_id = l.account_id
