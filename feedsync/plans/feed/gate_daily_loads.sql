SELECT posted_day, bool_and(good) AS may_load, count(*) FILTER (NOT good) AS bad_pages,
       first(page_id ORDER BY type_rank, page_id) FILTER (NOT good) AS stop_page_id,
       first(ptype ORDER BY type_rank, page_id) FILTER (NOT good) AS stop_ptype,
       first(CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                  WHEN NOT json_valid(body) THEN 'malformed'
                  ELSE 'no_data' END
             ORDER BY type_rank, page_id) FILTER (NOT good) AS stop_reason,
       if(bool_and(good), 0, sum(if(good, json_array_length(data), 0)))::BIGINT AS held_notices
FROM judged_pages JOIN ranks USING (ptype)
GROUP BY posted_day
