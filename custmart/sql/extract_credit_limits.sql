SELECT account_id, total_limit, used_limit, available_limit FROM credit_limits
