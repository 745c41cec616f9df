SELECT 'notices' AS source_table, landing_id::BIGINT AS source_id, unnest(notice)
FROM any_notices WHERE origin = 'archive'
UNION ALL BY NAME
SELECT 'opportunity_uploads' AS source_table, upload_id AS source_id,
       * EXCLUDE (upload_id, posted_day, queued_at)
FROM opportunity_uploads
UNION ALL BY NAME
SELECT 'crm_opportunities' AS source_table, record_id AS source_id,
       * EXCLUDE (record_id, contact_id, posted_day)
FROM crm_opportunities
