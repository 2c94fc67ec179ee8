, following AS (
    SELECT *, coalesce(consultation_timestamp - lag(consultation_timestamp) OVER w > INTERVAL 72 HOUR, true) AS begins
    FROM enriched_consultations WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY consultation_timestamp)
),
numbered AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY consultation_timestamp) AS episode
    FROM following
)
SELECT customer_id,
       min(consultation_timestamp) AS episode_start,
       max(consultation_timestamp) AS last_contact,
       count(*) AS consultations,
       count(*) FILTER (is_stuck) AS stuck_consultations,
       count(DISTINCT assignee) AS assignees,
       CASE WHEN count(*) FILTER (is_resolved AND resolution_timestamp IS NOT NULL) = count(*)
            THEN date_sub('second', min(consultation_timestamp), max(resolution_timestamp)) / 3600 END AS hours_to_full_resolution
FROM numbered
GROUP BY customer_id, episode
