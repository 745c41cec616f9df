SELECT posted_day, ptype,
       count(DISTINCT page_id) FILTER (good) AS good_pages,
       count(DISTINCT page_id) FILTER (NOT good) AS bad_pages,
       count(DISTINCT page_id) FILTER (fetched_at::DATE > posted_day + 1) AS late_pages,
       count(pos) AS notice_count,
       count(*) FILTER (active = 'Yes') AS active_notices
FROM judged_pages LEFT JOIN page_notices USING (page_id, posted_day, ptype)
GROUP BY ALL
