SELECT lead_email, count(*) AS open_solicitations,
       last(solicitation_number ORDER BY posted_day, landing_id) AS newest_number,
       last(title ORDER BY posted_day, landing_id) AS newest_title,
       last(department ORDER BY posted_day, landing_id) AS department,
       min(closing_day) AS next_closing,
       (SELECT min(contact_id) FROM crm_contacts WHERE lower(email_address) = lead_email) AS contact_id
FROM (
    FROM archive WHERE solicitation_number IS NOT NULL AND posted_day < '2020-12-08'
    QUALIFY row_number() OVER (
        PARTITION BY solicitation_number ORDER BY posted_day DESC, landing_id DESC) = 1
)
WHERE ptype IN ('r', 'p') AND selected AND lead_email IS NOT NULL
  AND (closing_day IS NULL OR closing_day >= '2020-12-08')
GROUP BY lead_email
