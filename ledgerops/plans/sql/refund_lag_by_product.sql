SELECT o.product_name, count(*) AS refund_events,
       count(date_diff('day', o.order_paid_date, i.invoice_revenue_date)) AS events_counted,
       quantile_cont(date_diff('day', o.order_paid_date, i.invoice_revenue_date), 0.5) AS median_days,
       quantile_cont(date_diff('day', o.order_paid_date, i.invoice_revenue_date), 0.9) AS p90_days,
       sum(i.invoice_refund_amount_eur) AS refund_amount_eur
FROM enriched_invoices i JOIN enriched_orders o ON i.order_id = o.order_id
WHERE i.invoice_refund_amount > 0
GROUP BY o.product_name
