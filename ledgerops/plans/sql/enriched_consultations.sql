SELECT * FROM enriched_consultations
