SELECT count(*) AS total_consultations,
       count(*) FILTER (WHERE is_stuck) AS stuck,
       count(*) FILTER (WHERE status_category = 'open_payment_blocked') AS payment_blocked,
       count(*) FILTER (WHERE status_category = 'open_waiting_customer') AS waiting_customer,
       count(*) FILTER (WHERE status_category = 'open_active') AS open_active,
       (count(*) FILTER (WHERE is_stuck))::DOUBLE / nullif(count(*), 0) AS stuck_rate,
       (count(*) FILTER (WHERE status_category = 'open_payment_blocked'))::DOUBLE
         / nullif(count(*) FILTER (WHERE is_stuck), 0) AS payment_blocked_share_of_stuck
FROM enriched_consultations
