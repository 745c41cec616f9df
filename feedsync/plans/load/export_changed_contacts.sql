WITH
merged AS (SELECT * EXCLUDE (origin, action) FROM merged_contacts WHERE origin = 'queue'),
changed AS (
    SELECT * EXCLUDE (posted_day) FROM merged
    EXCEPT SELECT * EXCLUDE (posted_day) FROM crm_contacts
)
SELECT * EXCLUDE (origin) FROM winning_contacts
WHERE origin = 'queue' AND email_address IN (SELECT email_address FROM changed)
