SELECT * FROM order_grain_invoice_groups
