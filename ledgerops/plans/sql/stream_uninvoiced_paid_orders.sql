SELECT o.order_id, o.customer_id, o.product_name, o.order_paid_date, o.order_net_revenue_eur,
       date_diff('day', o.order_paid_date + INTERVAL 2 DAY, a.as_of) AS days_overdue,
       coalesce(o.product_name = 'occ_once', false) AS is_priority
FROM enriched_orders o, (SELECT CAST(max(exported_at) AS DATE) AS as_of FROM order_ledger) a
WHERE o.order_paid_date IS NOT NULL
  AND CAST(o.order_paid_date + INTERVAL 2 DAY AS DATE) < a.as_of
  AND NOT EXISTS (SELECT 1 FROM invoice_rows i
                  WHERE i.order_id = o.order_id AND i.total_invoice_gross > 0
                    AND i.invoice_date <= CAST(o.order_paid_date + INTERVAL 2 DAY AS DATE))
