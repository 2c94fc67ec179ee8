SELECT count(*) FILTER (WHERE order_status = 'partially_paid') AS partially_paid_orders,
       count(*) AS total_orders,
       (count(*) FILTER (WHERE order_status = 'partially_paid'))::DOUBLE / nullif(count(*), 0) AS partial_payment_rate
FROM enriched_orders
