SELECT lead_email, posted_day AS first_day, solicitation_number AS first_number, department,
       count(*) OVER (PARTITION BY lead_email) AS notice_count
FROM archive
WHERE selected AND lead_email IS NOT NULL
  AND NOT EXISTS (FROM crm_contacts WHERE lower(email_address) = lead_email)
QUALIFY row_number() OVER (PARTITION BY lead_email ORDER BY posted_day, landing_id) = 1
