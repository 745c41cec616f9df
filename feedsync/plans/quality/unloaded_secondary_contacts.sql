SELECT lower(email) AS email_key, count(DISTINCT landing_id) AS notice_count,
       count(DISTINCT solicitation_number) AS solicitations, max(posted_day) AS last_day,
       last(full_name ORDER BY posted_day, landing_id, pos) FILTER (full_name <> '') AS full_name,
       last(phone ORDER BY posted_day, landing_id, pos) FILTER (phone <> '') AS phone
FROM archive_entries e
WHERE role = 'secondary' AND valid
  AND NOT EXISTS (FROM archive_entries p WHERE p.role = 'primary' AND lower(p.email) = lower(e.email))
  AND NOT EXISTS (FROM crm_contacts WHERE lower(email_address) = lower(e.email))
GROUP BY ALL
