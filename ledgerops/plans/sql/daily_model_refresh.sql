SELECT 'staged_orders' AS model, count(*) AS row_count FROM staged_orders
UNION ALL
SELECT 'staged_invoices' AS model, count(*) AS row_count FROM staged_invoices
UNION ALL
SELECT 'staged_consultations' AS model, count(*) AS row_count FROM staged_consultations
UNION ALL
SELECT 'customer_country_dimension' AS model, count(*) AS row_count FROM (SELECT DISTINCT customer_id, user_country FROM current_orders)
UNION ALL
SELECT 'enriched_orders' AS model, count(*) AS row_count FROM enriched_orders
UNION ALL
SELECT 'enriched_invoices' AS model, count(*) AS row_count FROM enriched_invoices
UNION ALL
SELECT 'invoice_groups' AS model, count(*) AS row_count FROM invoice_groups
UNION ALL
SELECT 'enriched_consultations' AS model, count(*) AS row_count FROM enriched_consultations
UNION ALL
SELECT 'revenue_reconciliation' AS model, count(*) AS row_count FROM revenue_reconciliation
UNION ALL
SELECT 'ops_consultation_mart' AS model, count(*) AS row_count FROM ops_consultation_mart
