SELECT run_date, window_day, strftime(window_day, '%m/%d/%Y') AS window_text,
       count(*) FILTER (posted_day = window_day) AS on_time,
       count(*) FILTER (posted_day < window_day) AS late,
       count(*) FILTER (posted_day > window_day) AS early,
       count(DISTINCT (posted_day, ptype)) FILTER (posted_day < window_day) AS late_slices,
       (max(window_day - posted_day) FILTER (posted_day < window_day))::INT AS max_days_late
FROM (SELECT *, fetched_at::DATE AS run_date, run_date - 1 AS window_day FROM notices)
GROUP BY ALL
