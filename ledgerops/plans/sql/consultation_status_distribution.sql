SELECT status_category, current_status, count(*) AS consultations,
       count(*)::DOUBLE / (SELECT count(*) FROM enriched_consultations) AS consultation_share
FROM enriched_consultations GROUP BY status_category, current_status
