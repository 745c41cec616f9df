WITH
volumes AS (SELECT department, posted_day, count(*) AS n FROM archive WHERE selected GROUP BY ALL),
cells AS (
    SELECT DISTINCT department,
           unnest((SELECT generate_series(min(posted_day), max(posted_day), INTERVAL 1 DAY)
                   FROM volumes))::DATE AS day
    FROM volumes
)
SELECT *, coalesce(notice_count >= 10 AND notice_count > 2 * usual, false) AS busy
FROM (
    SELECT c.department, day AS posted_day,
           sum(if(day = v.posted_day, n, 0))::BIGINT AS notice_count,
           sum(if(day - v.posted_day BETWEEN 0 AND 6, n, 0))::BIGINT AS week_total,
           CASE WHEN day - 28 >= (SELECT min(posted_day) FROM volumes)
                THEN sum(if(day - v.posted_day IN (7, 14, 21, 28), n, 0)) / 4 END AS usual
    FROM cells c JOIN volumes v ON v.department IS NOT DISTINCT FROM c.department
    GROUP BY c.department, day
)
