SELECT sla_bucket, count(*) AS consultations,
       count(*)::DOUBLE / (SELECT count(*) FROM enriched_consultations WHERE sla_bucket IS NOT NULL) AS consultation_share
FROM enriched_consultations WHERE sla_bucket IS NOT NULL GROUP BY sla_bucket
