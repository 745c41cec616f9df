SELECT record_id, solicitation_number, number_key,
       count(*) OVER same AS group_size,
       count(DISTINCT solicitation_number) OVER same AS spellings,
       first(record_id) OVER (same ORDER BY posted_day DESC NULLS LAST, record_id) AS keep_record_id
FROM (
    SELECT *, upper(regexp_replace(solicitation_number, '[^A-Za-z0-9]', '', 'g')) AS number_key
    FROM crm_opportunities
)
WHERE regexp_matches(number_key, '[0-9]')
WINDOW same AS (PARTITION BY number_key)
QUALIFY group_size > 1
