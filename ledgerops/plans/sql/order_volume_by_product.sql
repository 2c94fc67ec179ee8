SELECT product_name, count(*) AS orders,
       count(*)::DOUBLE / (SELECT count(*) FROM enriched_orders) AS order_share
FROM enriched_orders GROUP BY product_name
