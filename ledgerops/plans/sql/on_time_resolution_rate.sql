SELECT count(*) FILTER (WHERE is_resolved AND calendar_resolution_hours <= 72) AS on_time,
       count(*) AS total_consultations,
       count(*) FILTER (WHERE is_resolved) AS resolved_consultations,
       (count(*) FILTER (WHERE is_resolved AND calendar_resolution_hours <= 72))::DOUBLE / nullif(count(*), 0) AS rate_over_all,
       (count(*) FILTER (WHERE is_resolved AND calendar_resolution_hours <= 72))::DOUBLE
         / nullif(count(*) FILTER (WHERE is_resolved), 0) AS rate_over_resolved
FROM enriched_consultations
