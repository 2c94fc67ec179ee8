SELECT d.day,
       count(v.consultation_id) AS known_consultations,
       count(*) FILTER (WHERE v.current_status IN ('paymentPending', 'repurchasepaymentpending', 'registrationpending',
                                                    'waitingfileupload', 'waitingCustomerResponse', 'created')) AS open_consultations,
       count(*) FILTER (WHERE v.current_status IN ('paymentPending', 'repurchasepaymentpending', 'registrationpending')) AS payment_blocked
FROM (SELECT CAST(unnest(generate_series(min(CAST(exported_at AS DATE)), max(CAST(exported_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
      FROM consultations) d
LEFT JOIN LATERAL (
    SELECT consultation_id, current_status FROM consultations c
    WHERE c.exported_at < d.day + INTERVAL 1 DAY AND c.consultation_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY consultation_id ORDER BY exported_at DESC) = 1
) v ON true
GROUP BY d.day
