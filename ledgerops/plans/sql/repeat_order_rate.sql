SELECT count(*) FILTER (WHERE coalesce(k.order_consultation_count, 0) >= 3) AS repeat_orders,
       count(*) AS total_orders,
       (count(*) FILTER (WHERE coalesce(k.order_consultation_count, 0) >= 3))::DOUBLE / nullif(count(*), 0) AS repeat_order_rate
FROM current_orders o LEFT JOIN consultations_per_order k ON o.order_id = k.order_id
