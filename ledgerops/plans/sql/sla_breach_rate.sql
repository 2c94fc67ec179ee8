SELECT count(*) FILTER (WHERE is_sla_breached) AS breached_consultations,
       count(*) FILTER (WHERE is_resolved) AS resolved_consultations,
       (count(*) FILTER (WHERE is_sla_breached))::DOUBLE / nullif(count(*) FILTER (WHERE is_resolved), 0) AS breach_rate
FROM enriched_consultations
