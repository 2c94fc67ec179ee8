SELECT invoice_type, invoice_currency, count(*) AS events,
       count(DISTINCT order_id) AS orders,
       sum(invoice_gross_amount_eur) AS gross_eur, sum(invoice_refund_amount_eur) AS refund_eur
FROM enriched_invoices GROUP BY invoice_type, invoice_currency
