SELECT * FROM revenue_reconciliation
