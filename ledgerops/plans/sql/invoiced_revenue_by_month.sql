SELECT invoice_revenue_month, count(*) AS events,
       count(*) FILTER (WHERE invoice_type = 'Revenue Invoice') AS revenue_invoices,
       count(*) FILTER (WHERE invoice_type = 'Refund Invoice') AS refund_events,
       sum(invoice_gross_amount_eur) AS gross_eur, sum(invoice_refund_amount_eur) AS refund_eur,
       sum(invoice_net_revenue_eur) AS net_revenue_eur
FROM enriched_invoices GROUP BY invoice_revenue_month
