SELECT consultation_id, order_id, customer_id, current_status,
       consultation_timestamp AS consultation_date
FROM staged_consultations
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM current_orders)
