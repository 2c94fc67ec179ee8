SELECT invoice_sk, count(*) AS event_count, max(order_id) AS order_id
FROM staged_invoices WHERE invoice_sk IS NOT NULL GROUP BY invoice_sk HAVING count(*) >= 2
