SELECT count(*) FILTER (WHERE is_resolved) AS resolved_consultations,
       count(*) AS total_consultations,
       (count(*) FILTER (WHERE is_resolved))::DOUBLE / nullif(count(*), 0) AS resolution_rate
FROM enriched_consultations
