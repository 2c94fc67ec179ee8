SELECT coalesce(k.order_consultation_count, 0) AS consultation_count, count(*) AS orders,
       count(*)::DOUBLE / (SELECT count(*) FROM current_orders) AS order_share
FROM current_orders o LEFT JOIN consultations_per_order k ON o.order_id = k.order_id
GROUP BY 1
