WITH
calendar AS (
    SELECT unnest(generate_series(min(posted_day), max(posted_day), INTERVAL 1 DAY))::DATE AS posted_day
    FROM (SELECT posted_day FROM notices UNION SELECT posted_day FROM feed_pages)
),
missed AS (
    SELECT posted_day, unnest((SELECT list(ptype) FROM ranks)) AS ptype FROM calendar
    EXCEPT SELECT posted_day, ptype FROM notices
    EXCEPT SELECT posted_day, ptype FROM judged_pages WHERE good
),
firsts AS (
    FROM missed m
    WHERE NOT EXISTS (FROM missed o WHERE o.ptype = m.ptype AND o.posted_day = m.posted_day - 1)
),
lasts AS (
    FROM missed m
    WHERE NOT EXISTS (FROM missed o WHERE o.ptype = m.ptype AND o.posted_day = m.posted_day + 1)
),
runs AS (
    SELECT f.ptype, f.posted_day AS first_day, min(l.posted_day) AS last_day
    FROM firsts f JOIN lasts l ON l.ptype = f.ptype AND l.posted_day >= f.posted_day
    GROUP BY ALL
)
SELECT *, (last_day - first_day + 1)::INT AS missed_days,
       strftime(first_day, '%m/%d/%Y') AS posted_from, strftime(last_day, '%m/%d/%Y') AS posted_to,
       (SELECT count(*) FROM feed_pages p
        WHERE p.ptype = runs.ptype AND posted_day BETWEEN first_day AND last_day) AS bad_pages
FROM runs
