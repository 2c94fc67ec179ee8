SELECT count(*) FILTER (WHERE order_status = 'paid') AS paid_orders,
       count(*) AS total_orders,
       (count(*) FILTER (WHERE order_status = 'paid'))::DOUBLE / nullif(count(*), 0) AS completion_rate
FROM enriched_orders
