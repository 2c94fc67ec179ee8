SELECT * FROM current_consultations
