SELECT 'order_ledger' AS table_name, r.rule, r.failing_rows, r.total_rows FROM (
  SELECT unnest([
    {'rule': 'currency_not_convertible', 'failing_rows': count(*) FILTER (WHERE order_currency IS NULL OR order_currency NOT IN (SELECT currency FROM fx_rates))},
    {'rule': 'paid_before_order', 'failing_rows': count(*) FILTER (WHERE CAST(order_paid_date AS DATE) < CAST(order_date AS DATE))},
    {'rule': 'amount_missing', 'failing_rows': count(*) FILTER (WHERE order_amount IS NULL)},
    {'rule': 'refund_missing', 'failing_rows': count(*) FILTER (WHERE refund_amount IS NULL)}
  ], recursive := true), count(*) AS total_rows FROM current_orders) r
UNION ALL
SELECT 'invoice_events', r.rule, r.failing_rows, r.total_rows FROM (
  SELECT unnest([
    {'rule': 'order_missing', 'failing_rows': count(*) FILTER (WHERE order_id IS NULL)},
    {'rule': 'currency_not_convertible', 'failing_rows': count(*) FILTER (WHERE invoice_currency IS NULL OR invoice_currency NOT IN (SELECT currency FROM fx_rates))},
    {'rule': 'unknown_order', 'failing_rows': count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM current_orders))}
  ], recursive := true), count(*) AS total_rows FROM invoice_rows) r
UNION ALL
SELECT 'consultations', r.rule, r.failing_rows, r.total_rows FROM (
  SELECT unnest([
    {'rule': 'unknown_status', 'failing_rows': count(*) FILTER (WHERE status_category = 'unknown')},
    {'rule': 'unknown_type', 'failing_rows': count(*) FILTER (WHERE lifecycle_stage = '7_other')},
    {'rule': 'resolved_before_start', 'failing_rows': count(*) FILTER (WHERE resolution_timestamp < consultation_timestamp)},
    {'rule': 'dangling_order', 'failing_rows': count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM current_orders))}
  ], recursive := true), count(*) AS total_rows FROM enriched_consultations) r
