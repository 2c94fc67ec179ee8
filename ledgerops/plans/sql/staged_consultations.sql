SELECT * FROM staged_consultations
