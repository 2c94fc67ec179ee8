SELECT * FROM invoice_rows WHERE exported_at IS NOT NULL
