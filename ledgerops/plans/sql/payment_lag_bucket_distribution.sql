SELECT days_to_payment_bucket, count(*) AS orders,
       count(*)::DOUBLE / (SELECT count(*) FROM enriched_orders) AS order_share,
       sum(order_net_revenue_eur) AS net_revenue_eur
FROM enriched_orders GROUP BY days_to_payment_bucket
