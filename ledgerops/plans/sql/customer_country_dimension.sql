SELECT DISTINCT customer_id, user_country FROM current_orders
