, days AS (
    SELECT CAST(unnest(generate_series(min(CAST(exported_at AS DATE)), max(CAST(exported_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM consultations
),
open_counts AS (
    SELECT d.day, v.assignee, count(*) AS open_consultations
    FROM days d, LATERAL (
        SELECT consultation_id, assignee, current_status FROM consultations c
        WHERE c.exported_at < d.day + INTERVAL 1 DAY AND c.consultation_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY consultation_id ORDER BY exported_at DESC) = 1
    ) v
    WHERE v.current_status IN ('paymentPending', 'repurchasepaymentpending', 'registrationpending',
                               'waitingfileupload', 'waitingCustomerResponse', 'created')
    GROUP BY 1, 2
),
queues AS (SELECT DISTINCT assignee FROM open_counts),
grid AS (
    SELECT q.assignee, d.day, coalesce(o.open_consultations, 0) AS open_consultations
    FROM queues q CROSS JOIN days d
    LEFT JOIN open_counts o ON o.day = d.day AND o.assignee IS NOT DISTINCT FROM q.assignee
),
changes AS (
    SELECT assignee, day, open_consultations,
           open_consultations - lag(open_consultations, 1, 0) OVER (PARTITION BY assignee ORDER BY day) AS change
    FROM grid
)
SELECT assignee, day, open_consultations, change FROM changes WHERE change != 0
