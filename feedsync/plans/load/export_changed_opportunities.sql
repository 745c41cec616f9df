WITH
merged AS (
    SELECT * EXCLUDE (origin, action) REPLACE ((
        SELECT min(c.contact_id) FROM crm_contacts c
        WHERE lower(c.email_address) = lower(primary_email)
    ) AS contact_id)
    FROM merged_opportunities WHERE origin = 'queue' AND action <> 'kept'
),
changed AS (
    SELECT * EXCLUDE (posted_day) FROM merged
    EXCEPT SELECT * EXCLUDE (posted_day) FROM crm_opportunities
)
SELECT DISTINCT * EXCLUDE (upload_id, queued_at) FROM opportunity_uploads
WHERE upload_id IN (SELECT place FROM winning_opportunities WHERE origin = 'queue')
  AND solicitation_number IN (SELECT solicitation_number FROM changed)
