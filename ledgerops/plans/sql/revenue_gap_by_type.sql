SELECT discrepancy_type, count(*) AS row_count,
       sum(revenue_diff_eur) AS signed_gap_eur, sum(absolute_revenue_diff_eur) AS absolute_gap_eur,
       sum(absolute_revenue_diff_eur)::DOUBLE
         / nullif((SELECT sum(absolute_revenue_diff_eur) FROM revenue_reconciliation), 0)::DOUBLE AS share_of_absolute_gap
FROM revenue_reconciliation GROUP BY discrepancy_type
