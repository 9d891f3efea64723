WITH owned AS (
    SELECT p.*, o.account_id AS owner
    FROM invoice_payments p
    LEFT JOIN (SELECT DISTINCT invoice_id, account_id FROM invoices WHERE account_id IS NOT NULL) o
      ON p.invoice_id = o.invoice_id
)
SELECT invoice_id, owner AS invoice_account_id, account_id AS paying_account_id, paid_on, paid_amount,
       CASE WHEN owner IS NULL THEN 'unknown_invoice'
            WHEN paid_on IS NULL THEN 'no_date'
            WHEN account_id IS NULL THEN 'no_account'
            ELSE 'other_account' END AS issue
FROM owned w
WHERE owner IS NULL OR paid_on IS NULL OR NOT EXISTS (
    SELECT 1 FROM invoice_payments own
    WHERE own.invoice_id = w.invoice_id AND own.account_id = w.owner
      AND date_trunc('month', own.paid_on) = date_trunc('month', w.paid_on))
