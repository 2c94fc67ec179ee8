SELECT count(*) AS linked_consultations,
       count(*) FILTER (WHERE is_repeat_contact_order) AS repeat_contact_consultations,
       (count(*) FILTER (WHERE is_repeat_contact_order))::DOUBLE / nullif(count(*), 0) AS repeat_contact_rate
FROM ops_consultation_mart WHERE has_linked_order
