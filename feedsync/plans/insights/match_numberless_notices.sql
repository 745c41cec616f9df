SELECT n.landing_id, m.landing_id AS match_landing_id, m.solicitation_number AS match_number,
       (m.posted_day - n.posted_day)::INT AS days_later
FROM (FROM archive WHERE solicitation_number IS NULL) n
LEFT JOIN (FROM archive WHERE solicitation_number IS NOT NULL AND trim(title, ' ') <> '') m
    ON m.lead_email = n.lead_email
   AND lower(trim(m.title, ' ')) = lower(trim(n.title, ' '))
   AND m.posted_day BETWEEN n.posted_day AND n.posted_day + 90
QUALIFY row_number() OVER (PARTITION BY n.landing_id ORDER BY m.posted_day, m.landing_id) = 1
