SELECT revenue_month, discrepancy_type, count(*) AS row_count,
       sum(revenue_diff_eur) AS signed_gap_eur, sum(absolute_revenue_diff_eur) AS absolute_gap_eur,
       count(*) FILTER (WHERE is_reconciled) AS reconciled_rows
FROM revenue_reconciliation GROUP BY revenue_month, discrepancy_type
