SELECT account_id AS id_conta, status AS fl_status FROM instalment_plans WHERE status = 'A'
