SELECT department, window_start, window_start + 6 AS window_end, count(*) AS notice_count,
       count(*) FILTER (ptype IN ('r', 'p')) AS early_notices,
       count(*) FILTER (ptype = 'a') AS awards
FROM (SELECT *, posted_day - unnest(range(7))::INT AS window_start FROM archive WHERE selected)
GROUP BY ALL
