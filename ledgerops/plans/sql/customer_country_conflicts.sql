SELECT customer_id, count(DISTINCT user_country) AS country_count,
       list_sort(list(DISTINCT user_country) FILTER (WHERE user_country IS NOT NULL)) AS countries,
       count(*) AS orders
FROM current_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT user_country) >= 2
