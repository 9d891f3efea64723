SELECT account_id, min(due_date) AS first_due_date, max(due_date) AS last_due_date
FROM invoices GROUP BY account_id
