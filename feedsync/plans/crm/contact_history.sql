WITH
days AS (
    SELECT lower(email_address) AS email_key, posted_day,
           struct_pack(business_phone, title, department, sub_tier) AS fields
    FROM contact_uploads WHERE email_address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email_key, posted_day ORDER BY upload_id) = 1
),
versioned AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY email_key ORDER BY posted_day))::INT AS version
    FROM (
        SELECT *, fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY email_key ORDER BY posted_day)
            AS starts
        FROM days
    )
)
SELECT email_key, version, unnest(fields), valid_from,
       lead(valid_from) OVER (PARTITION BY email_key ORDER BY version) AS valid_to, days_seen
FROM (
    SELECT email_key, version, fields, min(posted_day) AS valid_from, count(*) AS days_seen
    FROM versioned GROUP BY ALL
)
