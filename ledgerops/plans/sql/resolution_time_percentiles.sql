SELECT count(calendar_resolution_hours) AS resolved_counted,
       quantile_cont(calendar_resolution_hours, 0.5) AS median_hours,
       quantile_cont(calendar_resolution_hours, 0.9) AS p90_hours
FROM enriched_consultations WHERE is_resolved
