SELECT * FROM ops_consultation_mart
