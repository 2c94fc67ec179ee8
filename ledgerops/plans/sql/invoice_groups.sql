SELECT * FROM invoice_groups
