WITH
placed AS (
    SELECT *, row_number() OVER (PARTITION BY posted_day, ptype ORDER BY landing_id) > 1000 AS lost
    FROM archive WHERE selected
),
judged AS (
    SELECT *, bool_and(lost) OVER (PARTITION BY posted_day, ptype, solicitation_number) AS lost_here,
           bool_and(lost) OVER (PARTITION BY solicitation_number) AS lost_everywhere
    FROM placed
)
SELECT posted_day, ptype, count(*) AS active_notices, (count(*) + 999) // 1000 AS requests_needed,
       count(*) FILTER (lost) AS lost_notices,
       count(DISTINCT solicitation_number) FILTER (lost_here) AS lost_numbers,
       count(DISTINCT solicitation_number) FILTER (lost_everywhere) AS never_delivered
FROM judged GROUP BY ALL
