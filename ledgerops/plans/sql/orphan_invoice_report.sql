SELECT g.order_id, g.invoice_date, g.invoice_currency, g.invoice_net_revenue_eur,
       g.total_invoice_events,
       CASE WHEN g.order_id IS NULL THEN 'no_order_id'
            WHEN o.order_id IS NOT NULL THEN 'order_unpaid'
            ELSE 'order_unknown' END AS orphan_reason
FROM invoice_groups g LEFT JOIN enriched_orders o ON g.order_id = o.order_id
WHERE g.order_id IS NULL OR o.order_id IS NULL OR NOT o.is_recognized_revenue
