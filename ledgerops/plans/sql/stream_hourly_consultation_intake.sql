SELECT date_trunc('hour', consultation_timestamp) AS hour_start, count(*) AS consultations, count(order_id) AS linked FROM enriched_consultations GROUP BY 1
