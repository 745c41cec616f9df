SELECT (SELECT coalesce(max(landing_id), 0) FROM notices)
           + row_number() OVER (ORDER BY posted_day, ptype, page_id, pos) AS landing_id,
       page_id, pos, posted_day, ptype, solicitation_number, title
FROM page_notices
