SELECT * FROM enriched_invoices
