SELECT count(days_to_payment) AS orders_counted,
       quantile_cont(days_to_payment, 0.5) AS median_days,
       quantile_cont(days_to_payment, 0.9) AS p90_days
FROM enriched_orders
