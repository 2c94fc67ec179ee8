SELECT product_name, discrepancy_type, count(*) AS row_count,
       sum(revenue_diff_eur) AS signed_gap_eur, sum(absolute_revenue_diff_eur) AS absolute_gap_eur
FROM revenue_reconciliation GROUP BY product_name, discrepancy_type
