, months AS (
    SELECT DISTINCT order_revenue_month AS m FROM enriched_orders WHERE is_recognized_revenue
    UNION
    SELECT DISTINCT CAST(date_trunc('month', CAST(coalesce(order_paid_date, order_date) AS DATE)) AS DATE)
    FROM order_ledger WHERE order_paid_date IS NOT NULL
),
at_close AS (
    SELECT mo.m, v.*
    FROM months mo, LATERAL (
        SELECT * FROM order_ledger l
        WHERE l.exported_at < mo.m + INTERVAL 1 MONTH AND l.order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
    ) v
),
close_agg AS (
    SELECT a.m, count(*) AS orders_at_close,
           sum(CAST(a.order_amount * coalesce(fx.rate_to_eur, 1) AS DECIMAL(38, 6))
               - CAST(a.refund_amount * coalesce(fx.rate_to_eur, 1) AS DECIMAL(38, 6))) AS net
    FROM at_close a LEFT JOIN fx_rates fx ON a.order_currency = fx.currency
    WHERE a.order_paid_date IS NOT NULL
      AND CAST(date_trunc('month', CAST(a.order_paid_date AS DATE)) AS DATE) = a.m
    GROUP BY a.m
),
now_agg AS (
    SELECT order_revenue_month AS m, count(*) AS orders_now, sum(order_net_revenue_eur) AS net
    FROM enriched_orders WHERE is_recognized_revenue GROUP BY 1
)
SELECT mo.m AS revenue_month,
       coalesce(c.orders_at_close, 0) AS orders_at_close,
       coalesce(n.orders_now, 0) AS orders_now,
       coalesce(c.net, 0) AS net_at_close_eur,
       coalesce(n.net, 0) AS net_now_eur,
       coalesce(n.net, 0) - coalesce(c.net, 0) AS restatement_eur
FROM months mo LEFT JOIN close_agg c ON c.m = mo.m LEFT JOIN now_agg n ON n.m = mo.m
WHERE c.m IS NOT NULL OR n.m IS NOT NULL
