SELECT g.signed_gap_eur, g.absolute_gap_eur, r.recognized_net_revenue_eur,
       g.signed_gap_eur::DOUBLE / nullif(r.recognized_net_revenue_eur, 0)::DOUBLE AS gap_share
FROM (SELECT sum(revenue_diff_eur) AS signed_gap_eur, sum(absolute_revenue_diff_eur) AS absolute_gap_eur
      FROM revenue_reconciliation) g,
     (SELECT sum(order_net_revenue_eur) AS recognized_net_revenue_eur FROM paid_orders) r
