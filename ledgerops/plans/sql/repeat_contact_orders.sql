SELECT o.order_id, o.customer_id, o.product_name, o.order_status,
       count(*) AS consultation_count,
       count(*) FILTER (WHERE c.is_stuck) AS stuck_consultations,
       min(c.consultation_timestamp) AS first_contact,
       max(c.consultation_timestamp) AS last_contact
FROM current_orders o JOIN enriched_consultations c ON c.order_id = o.order_id
GROUP BY o.order_id, o.customer_id, o.product_name, o.order_status
HAVING count(*) >= 3
