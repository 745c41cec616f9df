SELECT * EXCLUDE (origin) REPLACE (
    CASE WHEN action = 'kept' THEN contact_id ELSE (
        SELECT min(c.contact_id) FROM crm_contacts c
        WHERE lower(c.email_address) = lower(primary_email)
    ) END AS contact_id)
FROM merged_opportunities WHERE origin = 'queue'
