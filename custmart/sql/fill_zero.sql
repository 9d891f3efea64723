SELECT account_id, coalesce(CAST(used_limit AS DOUBLE), 0) AS used_limit,
       coalesce(CAST(available_limit AS DOUBLE), 0) AS available_limit
FROM credit_limits
