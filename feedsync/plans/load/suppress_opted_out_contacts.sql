WITH
reports AS (SELECT *, nullif(lower(trim(email_address, ' ')), '') AS email_key FROM mail_feedback),
blocks AS (
    SELECT email_key, reason, event_day FROM reports b
    WHERE reason IN ('opt_out', 'hard_bounce') AND NOT EXISTS (
        FROM reports i
        WHERE i.reason = 'opt_in' AND i.email_key = b.email_key AND i.event_day > b.event_day)
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY event_day, feedback_id) = 1
),
recipients AS (
    SELECT 'payload' AS target, upload_id, email_address FROM contact_uploads
    UNION
    SELECT 'audience', NULL, lead_email
    FROM (
        FROM archive WHERE solicitation_number IS NOT NULL AND posted_day < '2020-12-22'
        QUALIFY row_number() OVER (
            PARTITION BY solicitation_number ORDER BY posted_day DESC, landing_id DESC) = 1
    )
    WHERE ptype IN ('r', 'p') AND selected AND (closing_day IS NULL OR closing_day >= '2020-12-22')
)
SELECT recipients.*, reason IS NOT NULL AS suppressed, reason, event_day AS blocked_since
FROM recipients LEFT JOIN blocks ON email_key = lower(trim(email_address, ' '))
WHERE email_address IS NOT NULL
