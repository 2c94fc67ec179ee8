SELECT
  (SELECT completion_rate FROM (SELECT (count(*) FILTER (WHERE order_status = 'paid'))::DOUBLE / nullif(count(*), 0) AS completion_rate FROM enriched_orders)) AS completion_rate,
  (SELECT (count(*) FILTER (WHERE order_status = 'partially_paid'))::DOUBLE / nullif(count(*), 0) FROM enriched_orders) AS partial_payment_rate,
  (SELECT quantile_cont(days_to_payment, 0.5) FROM enriched_orders) AS median_payment_days,
  (SELECT quantile_cont(days_to_payment, 0.9) FROM enriched_orders) AS p90_payment_days,
  (SELECT (count(*) FILTER (WHERE is_resolved))::DOUBLE / nullif(count(*), 0) FROM enriched_consultations) AS resolution_rate,
  (SELECT quantile_cont(calendar_resolution_hours, 0.5) FROM enriched_consultations WHERE is_resolved) AS median_resolution_hours,
  (SELECT quantile_cont(calendar_resolution_hours, 0.9) FROM enriched_consultations WHERE is_resolved) AS p90_resolution_hours,
  (SELECT (count(*) FILTER (WHERE is_sla_breached))::DOUBLE / nullif(count(*) FILTER (WHERE is_resolved), 0) FROM enriched_consultations) AS sla_breach_rate,
  (SELECT (count(*) FILTER (WHERE is_stuck))::DOUBLE / nullif(count(*), 0) FROM enriched_consultations) AS stuck_rate,
  (SELECT (count(*) FILTER (WHERE is_repeat_contact_order))::DOUBLE / nullif(count(*), 0) FROM ops_consultation_mart WHERE has_linked_order) AS repeat_contact_rate,
  (SELECT (count(*) FILTER (WHERE coalesce(k.order_consultation_count, 0) >= 3))::DOUBLE / nullif(count(*), 0)
     FROM current_orders o LEFT JOIN consultations_per_order k ON o.order_id = k.order_id) AS repeat_order_rate,
  (SELECT (count(*) FILTER (WHERE is_resolved AND calendar_resolution_hours <= 72))::DOUBLE / nullif(count(*), 0) FROM enriched_consultations) AS on_time_rate,
  (SELECT (count(*) FILTER (WHERE order_refund_amount > 0))::DOUBLE / nullif(count(*), 0) FROM enriched_orders) AS refund_rate
