SELECT DISTINCT due_date, CAST(year(due_date) AS VARCHAR) || CAST(month(due_date) AS VARCHAR) AS month_key,
       CAST(year(due_date) AS VARCHAR) || CAST(month(due_date) AS VARCHAR) = '20266' AS in_run_month,
       DATE '2026-06-15' AS run_date, DATE '2026-06-13' AS look_back_start
FROM invoices
