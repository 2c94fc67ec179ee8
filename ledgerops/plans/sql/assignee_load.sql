SELECT assignee, count(*) AS consultations,
       (count(*) FILTER (WHERE is_resolved))::DOUBLE / count(*) AS resolution_rate,
       (count(*) FILTER (WHERE is_stuck))::DOUBLE / count(*) AS stuck_rate,
       quantile_cont(calendar_resolution_hours, 0.5) FILTER (WHERE is_resolved) AS median_resolved_hours
FROM enriched_consultations GROUP BY assignee
