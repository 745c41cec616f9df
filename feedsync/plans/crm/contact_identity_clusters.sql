WITH RECURSIVE
traits AS (
    SELECT contact_id, lower(trim(email_address, ' ')) AS email,
           regexp_replace(business_phone, '[^0-9]', '', 'g') AS digits, lower(last_name) AS name
    FROM crm_contacts
),
links AS (
    SELECT a.contact_id AS a, b.contact_id AS b
    FROM traits a JOIN traits b USING (email) WHERE email LIKE '%_@_%'
    UNION
    SELECT a.contact_id, b.contact_id
    FROM traits a JOIN traits b USING (digits, name) WHERE length(digits) >= 10 AND name <> ''
),
reached AS (
    SELECT contact_id, contact_id AS other FROM crm_contacts
    UNION
    SELECT contact_id, b FROM reached JOIN links ON a = other
)
SELECT contact_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
