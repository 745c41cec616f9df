WITH open_days AS (
    SELECT DISTINCT department, solicitation_number,
           unnest(generate_series(posted_day, least(closing_day, (SELECT max(posted_day) FROM notices)),
                                  INTERVAL 1 DAY))::DATE AS open_day
    FROM archive
    WHERE selected AND type_rank <= 4 AND solicitation_number IS NOT NULL AND closing_day IS NOT NULL
)
SELECT department, open_day, count(*) AS open_solicitations,
       count(*) FILTER (day_before IS DISTINCT FROM open_day - 1) AS newly_open
FROM (
    SELECT *, lag(open_day) OVER (PARTITION BY department, solicitation_number ORDER BY open_day)
        AS day_before
    FROM open_days
)
GROUP BY ALL
