SELECT page_id, posted_day, ptype,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN NOT good THEN 'no_data'
            WHEN json_array_length(data) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       CASE WHEN good THEN json_array_length(data)::INT END AS notice_count,
       coalesce(notice_count >= 1000, false) AS at_limit,
       CASE WHEN verdict = 'ok'
            THEN nullif(min(page_id) OVER (PARTITION BY posted_day, ptype, body), page_id)
       END AS repeat_of
FROM judged_pages
