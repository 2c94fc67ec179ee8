SELECT count(*) FILTER (WHERE order_refund_amount > 0) AS refunded_orders,
       count(*) AS total_orders,
       (count(*) FILTER (WHERE order_refund_amount > 0))::DOUBLE / nullif(count(*), 0) AS refund_rate
FROM enriched_orders
