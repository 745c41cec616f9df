WITH
stored AS (
    FROM crm_contacts
    UNPIVOT INCLUDE NULLS (old_value FOR field_name IN (COLUMNS(* EXCLUDE (contact_id, posted_day))))
),
imported AS (
    FROM (
        SELECT * EXCLUDE (origin, action), lower(email_address) AS email_key
        FROM merged_contacts WHERE origin = 'queue'
    )
    UNPIVOT INCLUDE NULLS (
        new_value FOR field_name IN (COLUMNS(* EXCLUDE (contact_id, posted_day, email_key))))
)
SELECT contact_id, field_name, email_key,
       (SELECT min(u.upload_id) FROM contact_uploads u
        WHERE lower(u.email_address) = email_key AND u.posted_day = i.posted_day) AS upload_id,
       old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'filled'
            WHEN new_value IS NULL THEN 'erased'
            ELSE 'changed' END AS effect
FROM stored JOIN imported i USING (contact_id, field_name)
WHERE old_value IS DISTINCT FROM new_value
