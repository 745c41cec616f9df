SELECT landing_id, field_name, solicitation_number, posted_day,
       lag(landing_id) OVER history AS previous_landing_id,
       lag(new_value) OVER history AS old_value, new_value
FROM (SELECT *, lead_email AS "lead" FROM archive WHERE solicitation_number IS NOT NULL)
UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (title, archive_date, naics_code, "lead"))
WINDOW history AS (PARTITION BY solicitation_number, field_name ORDER BY posted_day, landing_id)
QUALIFY previous_landing_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
