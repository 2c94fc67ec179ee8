SELECT * FROM enriched_orders
