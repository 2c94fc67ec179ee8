SELECT * FROM staged_invoices
