SELECT * FROM current_orders
