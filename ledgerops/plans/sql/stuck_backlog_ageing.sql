SELECT status_category,
       CASE WHEN age_seconds <= 24 * 3600 THEN 'a. same_day'
            WHEN age_seconds <= 72 * 3600 THEN 'b. within_3d'
            WHEN age_seconds <= 168 * 3600 THEN 'c. within_week'
            ELSE 'd. over_week' END AS age_band,
       count(*) AS consultations,
       min(consultation_timestamp) AS oldest_consultation_date
FROM (SELECT c.*, date_sub('second', c.consultation_timestamp, a.as_of) AS age_seconds
      FROM enriched_consultations c, (SELECT max(exported_at) AS as_of FROM consultations) a
      WHERE c.is_stuck AND c.consultation_timestamp <= a.as_of)
GROUP BY 1, 2
