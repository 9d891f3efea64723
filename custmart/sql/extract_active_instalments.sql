SELECT account_id, status FROM instalment_plans WHERE status = 'A'
