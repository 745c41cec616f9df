WITH
stored AS (
    FROM (SELECT *, solicitation_number AS number FROM crm_opportunities)
    UNPIVOT INCLUDE NULLS (
        old_value FOR field_name IN (COLUMNS(* EXCLUDE (record_id, contact_id, posted_day, number))))
),
uploaded AS (
    FROM (SELECT *, solicitation_number AS number FROM winning_opportunities WHERE origin = 'queue')
    UNPIVOT INCLUDE NULLS (
        new_value FOR field_name IN (COLUMNS(* EXCLUDE (origin, place, posted_day, number))))
)
SELECT record_id, field_name, number AS solicitation_number, place AS upload_id, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'filled'
            WHEN new_value IS NULL THEN 'erased'
            ELSE 'changed' END AS effect
FROM stored s JOIN uploaded u USING (number, field_name)
WHERE (s.posted_day IS NULL OR s.posted_day <= u.posted_day) AND old_value IS DISTINCT FROM new_value
