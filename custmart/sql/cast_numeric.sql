SELECT account_id, CAST(total_limit AS DOUBLE) AS total_limit, CAST(used_limit AS DOUBLE) AS used_limit,
       CAST(available_limit AS DOUBLE) AS available_limit
FROM credit_limits
