SELECT * FROM instalment_plans WHERE status = 'A'
