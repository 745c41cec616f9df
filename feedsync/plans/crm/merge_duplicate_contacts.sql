WITH
members AS (
    SELECT *,
           if(email_address LIKE '%@%',
              min(contact_id) OVER (PARTITION BY lower(email_address)), contact_id) AS survivor,
           (SELECT count(*) FROM crm_opportunities r WHERE r.contact_id = c.contact_id) AS links
    FROM crm_contacts c
)
SELECT survivor AS contact_id,
       any_value(COLUMNS(* EXCLUDE (contact_id, posted_day, survivor, links))
                 ORDER BY members.contact_id),
       count(*) AS merged_records,
       sum(links)::BIGINT AS opportunities,
       sum(if(members.contact_id = survivor, 0, links))::BIGINT AS moved_links
FROM members GROUP BY survivor
