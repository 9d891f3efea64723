SELECT account_id, CAST(round_even(total_limit, 2) AS DOUBLE) AS total_limit,
       CAST(round_even(used_limit, 2) AS DOUBLE) AS used_limit,
       CAST(round_even(available_limit, 2) AS DOUBLE) AS available_limit
FROM credit_limits
