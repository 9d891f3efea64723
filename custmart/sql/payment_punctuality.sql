WITH issued AS (
  SELECT dense_rank() OVER (ORDER BY account_id, due_date, active_code, sms_code, invoice_amount) AS invoice, *
  FROM (SELECT DISTINCT * FROM invoices)
), counted AS (
  SELECT DISTINCT invoice, account_id, due_date, invoice_amount FROM issued
  WHERE due_date < DATE '2026-06-15' AND invoice_amount > 0
), payments AS (
  SELECT i.invoice, p.paid_on, p.paid_amount
  FROM issued i JOIN invoice_payments p ON p.invoice_id = i.invoice_id AND p.paid_on <= DATE '2026-06-15'
), settled AS (
  SELECT c.invoice, c.account_id, c.due_date,
         (SELECT min(a.paid_on) FROM payments a WHERE a.invoice = c.invoice AND c.invoice_amount <= (
            SELECT sum(b.paid_amount) FROM payments b WHERE b.invoice = c.invoice AND b.paid_on <= a.paid_on)) AS settled_on
  FROM counted c
)
SELECT account_id, count(*) AS invoices, count(*) FILTER (settled_on <= due_date) AS on_time,
       count(*) FILTER (settled_on > due_date) AS late, count(*) FILTER (settled_on IS NULL) AS unsettled,
       avg(settled_on - due_date) FILTER (settled_on > due_date) AS mean_delay,
       max(settled_on - due_date) FILTER (settled_on > due_date) AS longest_delay, max(settled_on) AS last_settled_on
FROM settled GROUP BY account_id
