WITH
feed AS (
    SELECT a.solicitation_number, a.landing_id, a.posted_day AS feed_day, notice
    FROM archive a JOIN any_notices n ON n.origin = 'archive' AND n.landing_id = a.landing_id
    WHERE a.selected AND lead_email IS NOT NULL AND a.solicitation_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.solicitation_number
                               ORDER BY a.posted_day DESC, a.type_rank DESC, a.landing_id DESC) = 1
),
crm AS (
    SELECT solicitation_number, record_id, posted_day AS crm_day,
           count(*) OVER (PARTITION BY solicitation_number) AS records,
           struct_pack(title, solicitation_number, department, sub_tier, office, posted_date,
                       notice_type, base_type, archive_type, archive_date, naics_code,
                       classification_code, active, ui_link, office_zipcode, office_city,
                       office_state) AS stored
    FROM crm_opportunities WHERE solicitation_number IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY solicitation_number)
)
SELECT solicitation_number, landing_id, feed_day, record_id, crm_day,
       coalesce(records, 0) AS crm_records,
       CASE WHEN record_id IS NULL THEN 'missing_in_crm'
            WHEN landing_id IS NULL THEN 'only_in_crm'
            WHEN crm_day IS NULL OR crm_day < feed_day THEN 'crm_behind'
            WHEN crm_day > feed_day THEN 'crm_ahead'
            WHEN notice IS DISTINCT FROM stored THEN 'differs'
            ELSE 'equal' END AS outcome
FROM feed FULL JOIN crm USING (solicitation_number)
