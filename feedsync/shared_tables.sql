-- Derived tables that the jobs' statements share.
WITH
ranks AS (
    SELECT unnest(['r', 'p', 'o', 'k', 's', 'u', 'a']) AS ptype, unnest(range(1, 8))::INT AS type_rank
),
mapped_fields (column_name, field_name) AS (VALUES
    ('title', 'title'), ('solicitation_number', 'solicitationNumber'), ('department', 'department'),
    ('sub_tier', 'subTier'), ('office', 'office'), ('posted_date', 'postedDate'),
    ('notice_type', 'type'), ('base_type', 'baseType'), ('archive_type', 'archiveType'),
    ('archive_date', 'archiveDate'), ('naics_code', 'naicsCode'),
    ('classification_code', 'classificationCode'), ('active', 'active'), ('ui_link', 'uiLink'),
    ('office_zipcode', 'officeAddress.zipcode'), ('office_city', 'officeAddress.city'),
    ('office_state', 'officeAddress.state'), ('primary_email', 'primary_email'),
    ('primary_phone', 'primary_phone'), ('primary_title', 'primary_title'),
    ('primary_first_name', 'primary_firstName'), ('primary_last_name', 'primary_lastName')
),
catalog AS (
    SELECT object_id, (generate_subscripts(fields, 1) - 1)::INT AS pos,
           unnest(fields) ->> 'id' AS field_id, unnest(fields) ->> 'name' AS field_name
    FROM (
        SELECT object_id, CASE WHEN json_valid(body) THEN body END -> '$.fields[*]' AS fields
        FROM object_descriptions
    )
),
archive AS (
    SELECT n.* EXCLUDE (office_address),
           office_address.zipcode AS office_zipcode,
           office_address.city AS office_city,
           office_address.state AS office_state,
           type_rank,
           coalesce(active = 'Yes', false) AND type_rank IS NOT NULL AS selected,
           list_filter(point_of_contact, lambda e: e.type = 'primary' AND e.email LIKE '%@%')
               AS own_primaries,
           list_filter(point_of_contact, lambda e: e.type = 'secondary' AND e.email LIKE '%@%')
               AS own_secondaries,
           lower(own_primaries[1].email) AS lead_email,
           CASE WHEN regexp_full_match(naics_code, '[0-9]{6}') THEN naics_code END AS industry,
           CASE WHEN regexp_full_match(archive_date, '\d{4}-\d\d-\d\d') AND archive_date >= '0001'
                THEN try_cast(archive_date AS DATE) END AS closing_day
    FROM notices n LEFT JOIN ranks USING (ptype)
),
judged_pages AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN body END -> '$.opportunitiesData' AS data,
           coalesce(json_type(data) = 'ARRAY', false) AS good
    FROM feed_pages
),
page_elements AS (
    SELECT page_id, posted_day, ptype, fetched_at,
           (generate_subscripts(data -> '$[*]', 1) - 1)::INT AS pos,
           unnest(data -> '$[*]') AS element
    FROM judged_pages WHERE good
),
page_notices AS (
    SELECT page_id, pos, posted_day, ptype,
           element ->> 'title' AS title,
           element ->> 'solicitationNumber' AS solicitation_number,
           element ->> 'department' AS department,
           element ->> 'subTier' AS sub_tier,
           element ->> 'office' AS office,
           element ->> 'postedDate' AS posted_date,
           element ->> 'type' AS notice_type,
           element ->> 'baseType' AS base_type,
           element ->> 'archiveType' AS archive_type,
           element ->> 'archiveDate' AS archive_date,
           element ->> 'naicsCode' AS naics_code,
           element ->> 'classificationCode' AS classification_code,
           element ->> 'active' AS active,
           element ->> 'uiLink' AS ui_link,
           element ->> '$.officeAddress.zipcode' AS office_zipcode,
           element ->> '$.officeAddress.city' AS office_city,
           element ->> '$.officeAddress.state' AS office_state,
           list_transform(
               json_extract(element, '$.pointOfContact[*]'),
               lambda e: {'type': e ->> 'type', 'email': e ->> 'email', 'phone': e ->> 'phone',
                          'title': e ->> 'title', 'full_name': e ->> 'fullName'}
           ) AS point_of_contact
    FROM page_elements
),
awards AS (
    SELECT page_id, pos, posted_day, solicitation_number, title, department, naics_code,
           if(json_type(element, '$.award.awardee.name') = 'VARCHAR',
              element ->> '$.award.awardee.name', NULL) AS vendor_name,
           if(json_type(element, '$.award.awardee.place.city') = 'VARCHAR',
              element ->> '$.award.awardee.place.city', NULL) AS vendor_city,
           if(json_type(element, '$.award.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(element ->> '$.award.amount', '[0-9]+(\.[0-9]+)?'),
              element ->> '$.award.amount', NULL)::DOUBLE AS amount
    FROM page_notices JOIN page_elements USING (page_id, pos, posted_day, ptype)
    WHERE ptype = 'a' AND json_type(element, '$.award') = 'OBJECT'
    QUALIFY ui_link IS NULL OR row_number() OVER (
        PARTITION BY posted_day, ui_link ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
),
-- The archive, the pages, and the archive with text for nulls, each under its own origin.
any_notices AS (
    SELECT origin, landing_id, posted_day, ptype, type_rank, solicitation_number, point_of_contact,
           coalesce(active = 'Yes', false) AND type_rank IS NOT NULL AS selected,
           struct_pack(title, solicitation_number, department, sub_tier, office, posted_date,
                       notice_type, base_type, archive_type, archive_date, naics_code,
                       classification_code, active, ui_link, office_zipcode, office_city,
                       office_state) AS notice
    FROM (
        SELECT 'archive' AS origin, * EXCLUDE (type_rank, selected) FROM archive
        UNION ALL BY NAME
        SELECT 'pages' AS origin, page_id::HUGEINT * 4294967296 + pos AS landing_id, *
        FROM page_notices
        UNION ALL BY NAME
        SELECT 'legacy' AS origin, landing_id, posted_day, ptype, point_of_contact,
               coalesce(
                   COLUMNS('^(title|department|sub_tier|office.*|active|.*_(number|date|type|code|link))$'),
                   CASE WHEN ptype <> 'r' THEN 'nan' END)
        FROM archive
    ) LEFT JOIN ranks USING (ptype)
),
any_entries AS (
    SELECT * EXCLUDE (e, filler) REPLACE (coalesce(solicitation_number, filler) AS solicitation_number),
           e.type AS role,
           e.email AS email,
           coalesce(e.phone, filler) AS phone,
           coalesce(e.title, filler) AS title,
           coalesce(e.full_name, filler) AS full_name,
           coalesce(e.email LIKE '%@%', false) AS valid,
           list_transform(
               string_split(coalesce(e.full_name, filler), ' '),
               lambda word: coalesce(array_to_string(list_transform(
                   regexp_extract_all(word, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
                   lambda run: upper(run[1]) || lower(run[2:])), ''), '')
           ) AS name_words
    FROM (
        SELECT origin, landing_id, posted_day, ptype, solicitation_number, selected,
               (generate_subscripts(point_of_contact, 1) - 1)::INT AS pos,
               unnest(point_of_contact) AS e,
               CASE WHEN origin = 'legacy' THEN 'nan' END AS filler
        FROM any_notices
    )
),
archive_entries AS (
    SELECT * REPLACE (landing_id::BIGINT AS landing_id) FROM any_entries WHERE origin = 'archive'
),
-- Every opportunity, with its place in the order of the load.
pairs AS (
    SELECT n.origin,
           row_number() OVER (ORDER BY n.posted_day, n.type_rank, n.landing_id, p.landing_id, p.pos,
                                       s.landing_id, s.pos) AS place,
           n.landing_id, p.landing_id AS primary_landing_id, p.pos AS primary_pos,
           s.landing_id AS secondary_landing_id, s.pos AS secondary_pos, n.posted_day, n.ptype,
           unnest(n.notice),
           p.email AS primary_email, p.phone AS primary_phone, p.title AS primary_title,
           p.name_words[1] AS primary_first_name, p.name_words[-1] AS primary_last_name,
           s.email AS secondary_email, s.phone AS secondary_phone, s.title AS secondary_title,
           s.name_words[1] AS secondary_first_name, s.name_words[-1] AS secondary_last_name
    FROM any_notices n
    JOIN (FROM any_entries WHERE selected AND valid AND role = 'primary') p
        USING (origin, posted_day, ptype, solicitation_number)
    LEFT JOIN (FROM any_entries WHERE selected AND valid AND role = 'secondary') s
        USING (origin, posted_day, ptype, solicitation_number)
    WHERE n.selected
),
sent_contacts AS (
    SELECT origin, place, posted_day, primary_email AS email_address,
           primary_phone AS business_phone, primary_title AS title,
           primary_first_name AS first_name, primary_last_name AS last_name,
           office_zipcode AS zip_or_postal_code, office_city AS city,
           office_state AS state_or_province, department, sub_tier
    FROM pairs
    QUALIFY place = min(place) OVER (PARTITION BY origin, posted_day, primary_email)
    UNION ALL BY NAME
    SELECT 'queue' AS origin, upload_id AS place, * EXCLUDE (upload_id, queued_at)
    FROM contact_uploads
),
sent_opportunities AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^secondary_|_id$|_pos$|^ptype$|^queued_at$'))
    FROM (
        FROM pairs
        UNION ALL BY NAME
        SELECT 'queue' AS origin, upload_id AS place, * FROM opportunity_uploads
    )
),
winning_contacts AS (
    SELECT * EXCLUDE (place) FROM sent_contacts WHERE email_address IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, lower(email_address) ORDER BY posted_day DESC, place) = 1
),
winning_opportunities AS (
    FROM sent_opportunities WHERE solicitation_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, solicitation_number ORDER BY posted_day DESC, place DESC) = 1
),
-- The CRM's tables after loading the pages, and after importing the queues.
merged_contacts AS (
    FROM (
        SELECT c.contact_id, if(c.contact_id IS NULL, 'inserted', 'updated') AS action, w.*
        FROM winning_contacts w
        LEFT JOIN (
            FROM crm_contacts
            QUALIFY contact_id = min(contact_id) OVER (PARTITION BY lower(email_address))
        ) c ON lower(c.email_address) = lower(w.email_address)
        WHERE c.posted_day IS NULL OR c.posted_day <= w.posted_day
        UNION ALL BY NAME
        SELECT unnest(['pages', 'queue']) AS origin, 'kept' AS action, * FROM crm_contacts
    )
    QUALIFY action <> 'kept' OR count(*) OVER (PARTITION BY origin, contact_id) = 1
),
merged_opportunities AS (
    FROM (
        SELECT r.record_id, if(r.record_id IS NULL, 'inserted', 'updated') AS action,
               NULL::BIGINT AS contact_id, w.* EXCLUDE (place)
        FROM winning_opportunities w
        LEFT JOIN crm_opportunities r ON r.solicitation_number = w.solicitation_number
        WHERE r.posted_day IS NULL OR r.posted_day <= w.posted_day
        UNION ALL BY NAME
        SELECT unnest(['pages', 'queue']) AS origin, 'kept' AS action, * FROM crm_opportunities
    )
    QUALIFY action <> 'kept' OR count(*) OVER (PARTITION BY origin, record_id) = 1
)
