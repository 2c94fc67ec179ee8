SELECT status_group, count(*) AS orders,
       count(*)::DOUBLE / (SELECT count(*) FROM enriched_orders) AS order_share
FROM (SELECT CASE WHEN order_status = 'paid' THEN 'paid'
                  WHEN order_status = 'partially_paid' THEN 'partially_paid'
                  ELSE 'not_paid' END AS status_group FROM enriched_orders)
GROUP BY status_group
