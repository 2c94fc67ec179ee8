SELECT count(h) AS resolved_counted,
       quantile_cont(h, 0.5) AS median_business_hours, quantile_cont(h, 0.9) AS p90_business_hours
FROM (SELECT sign(s) * floor((abs(s) + 18) / 36) / 100.0 AS h
      FROM (SELECT (floor(date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', resolution_timestamp)) AS DATE)) / 7) * 45 * 3600 + CASE WHEN (date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', resolution_timestamp)) AS DATE)) - floor(date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', resolution_timestamp)) AS DATE)) / 7) * 7) < 5 THEN (date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', resolution_timestamp)) AS DATE)) - floor(date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', resolution_timestamp)) AS DATE)) / 7) * 7) * 9 * 3600 + least(greatest((hour(timezone('Europe/Berlin', timezone('UTC', resolution_timestamp))) * 3600 + minute(timezone('Europe/Berlin', timezone('UTC', resolution_timestamp))) * 60 + second(timezone('Europe/Berlin', timezone('UTC', resolution_timestamp)))) - 9 * 3600, 0), 9 * 3600) ELSE 5 * 9 * 3600 END) - (floor(date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', consultation_timestamp)) AS DATE)) / 7) * 45 * 3600 + CASE WHEN (date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', consultation_timestamp)) AS DATE)) - floor(date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', consultation_timestamp)) AS DATE)) / 7) * 7) < 5 THEN (date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', consultation_timestamp)) AS DATE)) - floor(date_diff('day', DATE '1970-01-05', CAST(timezone('Europe/Berlin', timezone('UTC', consultation_timestamp)) AS DATE)) / 7) * 7) * 9 * 3600 + least(greatest((hour(timezone('Europe/Berlin', timezone('UTC', consultation_timestamp))) * 3600 + minute(timezone('Europe/Berlin', timezone('UTC', consultation_timestamp))) * 60 + second(timezone('Europe/Berlin', timezone('UTC', consultation_timestamp)))) - 9 * 3600, 0), 9 * 3600) ELSE 5 * 9 * 3600 END) AS s FROM enriched_consultations
            WHERE is_resolved AND consultation_timestamp IS NOT NULL AND resolution_timestamp IS NOT NULL))
