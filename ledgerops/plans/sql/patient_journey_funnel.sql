, contacts AS (
    SELECT customer_id, lifecycle_stage AS stage, consultation_timestamp AS moment
    FROM enriched_consultations WHERE customer_id IS NOT NULL
),
s1 AS (SELECT customer_id, min(moment) AS moment FROM contacts WHERE stage = '1_acquisition' GROUP BY 1),
s2 AS (SELECT c.customer_id, min(c.moment) AS moment, any_value(p.moment) AS earlier FROM contacts c JOIN s1 p USING (customer_id)
       WHERE stage = '2_intake' AND c.moment >= p.moment GROUP BY 1),
s3 AS (SELECT c.customer_id, min(c.moment) AS moment, any_value(p.moment) AS earlier FROM contacts c JOIN s2 p USING (customer_id)
       WHERE stage = '3_treatment' AND c.moment >= p.moment GROUP BY 1),
s4 AS (SELECT c.customer_id, min(c.moment) AS moment, any_value(p.moment) AS earlier FROM contacts c JOIN s3 p USING (customer_id)
       WHERE stage = '4_renewal' AND c.moment >= p.moment GROUP BY 1),
s5 AS (SELECT c.customer_id, min(c.moment) AS moment, any_value(p.moment) AS earlier FROM contacts c JOIN s4 p USING (customer_id)
       WHERE stage = '5_repurchase' AND c.moment >= p.moment GROUP BY 1),
stages AS (
    SELECT '1_acquisition' AS lifecycle_stage, count(*) AS customers, NULL::DOUBLE AS seconds FROM s1
    UNION ALL SELECT '2_intake', count(*), median(date_sub('second', earlier, moment)) FROM s2
    UNION ALL SELECT '3_treatment', count(*), median(date_sub('second', earlier, moment)) FROM s3
    UNION ALL SELECT '4_renewal', count(*), median(date_sub('second', earlier, moment)) FROM s4
    UNION ALL SELECT '5_repurchase', count(*), median(date_sub('second', earlier, moment)) FROM s5
)
SELECT lifecycle_stage, customers,
       customers / nullif(lag(customers) OVER (ORDER BY lifecycle_stage), 0) AS share_of_previous,
       seconds / 86400 AS median_days_from_previous
FROM stages
