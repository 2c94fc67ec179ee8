SELECT user_country, discrepancy_type, count(*) AS row_count,
       count(*) FILTER (WHERE NOT is_reconciled) AS mismatched_rows,
       sum(revenue_diff_eur) AS signed_gap_eur, sum(absolute_revenue_diff_eur) AS absolute_gap_eur
FROM revenue_reconciliation GROUP BY user_country, discrepancy_type
