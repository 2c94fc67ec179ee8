SELECT i.order_id, i.invoice_id, i.invoice_date, o.order_currency, i.invoice_currency,
       i.total_invoice_gross, i.refund_amount
FROM invoice_rows i JOIN current_orders o ON i.order_id = o.order_id
WHERE i.invoice_currency IS DISTINCT FROM o.order_currency
