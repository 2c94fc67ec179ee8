SELECT resolution_date, count(*) AS resolved, count(*) FILTER (WHERE is_sla_breached) AS breached FROM enriched_consultations WHERE is_resolved GROUP BY resolution_date
