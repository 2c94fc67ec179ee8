SELECT consultation_month, count(*) AS consultations,
       (count(*) FILTER (WHERE is_resolved))::DOUBLE / count(*) AS resolution_rate,
       (count(*) FILTER (WHERE is_stuck))::DOUBLE / count(*) AS stuck_rate,
       (count(*) FILTER (WHERE is_sla_breached))::DOUBLE / nullif(count(*) FILTER (WHERE is_resolved), 0) AS sla_breach_rate,
       quantile_cont(calendar_resolution_hours, 0.5) FILTER (WHERE is_resolved) AS median_resolution_hours,
       quantile_cont(calendar_resolution_hours, 0.9) FILTER (WHERE is_resolved) AS p90_resolution_hours,
       (count(*) FILTER (WHERE is_resolved AND calendar_resolution_hours <= 72))::DOUBLE / count(*) AS on_time_rate
FROM enriched_consultations GROUP BY consultation_month
