WITH
contacts AS (
    SELECT lower(w.email_address) AS email_key,
           CASE WHEN c.contact_id IS NULL THEN 'inserted'
                WHEN c.posted_day > w.posted_day THEN 'kept'
                ELSE 'updated' END AS contact_action,
           if(contact_action = 'kept', c.email_address, w.email_address) AS contact_email,
           if(contact_action = 'kept', c.last_name, w.last_name) AS contact_last_name
    FROM sent_contacts w LEFT JOIN crm_contacts c ON lower(c.email_address) = lower(w.email_address)
    WHERE origin = 'pages' AND w.posted_day = '2020-12-21'
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY place, c.contact_id) = 1
),
winners AS (
    SELECT * EXCLUDE (origin, place) FROM sent_opportunities
    WHERE origin = 'pages' AND posted_day = '2020-12-21'
    QUALIFY place = max(place) OVER (PARTITION BY solicitation_number)
),
loaded AS (
    SELECT r.record_id, if(r.record_id IS NULL, 'inserted', 'updated') AS action, w.*,
           contact_email, contact_last_name, contact_action
    FROM winners w
    LEFT JOIN crm_opportunities r ON r.solicitation_number = w.solicitation_number
    LEFT JOIN contacts ON email_key = lower(w.primary_email)
    WHERE r.posted_day IS NULL OR r.posted_day <= w.posted_day
)
FROM loaded
UNION ALL BY NAME
SELECT 'kept' AS action, * EXCLUDE (contact_id)
FROM crm_opportunities ANTI JOIN loaded USING (record_id)
