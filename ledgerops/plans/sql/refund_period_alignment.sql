SELECT o.order_revenue_month, i.invoice_revenue_month AS refund_month,
       count(*) AS refund_events, count(DISTINCT i.order_id) AS orders,
       sum(i.invoice_refund_amount_eur) AS refund_amount_eur
FROM enriched_invoices i JOIN enriched_orders o ON i.order_id = o.order_id
WHERE i.invoice_refund_amount > 0
  AND (i.invoice_revenue_month IS NULL OR o.order_revenue_month IS NULL
       OR i.invoice_revenue_month != o.order_revenue_month)
GROUP BY 1, 2
