SELECT order_revenue_month, count(*) AS paid_orders,
       sum(order_amount_eur) AS amount_eur, sum(order_refund_amount_eur) AS refund_eur,
       sum(order_net_revenue_eur) AS net_revenue_eur
FROM enriched_orders WHERE is_recognized_revenue GROUP BY order_revenue_month
