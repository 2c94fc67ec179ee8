SELECT assignee, consultation_month, count(*) AS consultations,
       count(*) FILTER (WHERE is_resolved) AS resolved,
       count(*) FILTER (WHERE is_stuck) AS stuck,
       count(*) FILTER (WHERE is_sla_breached) AS sla_breached,
       quantile_cont(calendar_resolution_hours, 0.5) FILTER (WHERE is_resolved) AS median_resolved_hours
FROM enriched_consultations GROUP BY assignee, consultation_month
