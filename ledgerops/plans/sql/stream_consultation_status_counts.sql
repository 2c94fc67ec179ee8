SELECT status_category, count(*) AS consultations FROM enriched_consultations GROUP BY status_category
