SELECT CAST(date_trunc('month', CAST(opened AS DATE)) AS DATE) AS consultation_month,
       count(*) AS consultations,
       count(*) FILTER (WHERE coalesce(last_open > first_resolved, false)) AS reopened_consultations,
       (count(*) FILTER (WHERE coalesce(last_open > first_resolved, false)))::DOUBLE / count(*) AS reopen_rate
FROM (SELECT consultation_id,
             min(exported_at) FILTER (WHERE current_status = 'done') AS first_resolved,
             max(exported_at) FILTER (WHERE current_status IN ('paymentPending', 'repurchasepaymentpending',
                 'registrationpending', 'waitingfileupload', 'waitingCustomerResponse', 'created')) AS last_open,
             arg_max(consultation_date, exported_at) AS opened
      FROM consultations WHERE consultation_id IS NOT NULL AND exported_at IS NOT NULL
      GROUP BY consultation_id)
GROUP BY 1
