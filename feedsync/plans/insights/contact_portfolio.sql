WITH records AS (
    SELECT *, if(regexp_full_match(naics_code, '[0-9]{6}'), naics_code, NULL) AS industry,
           count(*) OVER (PARTITION BY contact_id, naics_code) AS in_industry
    FROM crm_opportunities
)
SELECT contact_id, email_address, count(record_id) AS opportunities,
       count(*) FILTER (active = 'Yes') AS active_opportunities,
       min(r.posted_day) AS first_day, max(r.posted_day) AS last_day,
       count(DISTINCT industry) AS industries,
       any_value(industry ORDER BY in_industry DESC, industry) AS top_industry,
       first(r.title ORDER BY r.posted_day DESC NULLS LAST, record_id DESC) AS latest_title
FROM crm_contacts LEFT JOIN records r USING (contact_id)
GROUP BY ALL
