WITH steps AS (
    SELECT ptype AS from_ptype, lead(ptype, 1, 'end') OVER path AS to_ptype,
           lead(day) OVER path - day AS days
    FROM (
        SELECT solicitation_number, ptype, type_rank, min(posted_day) AS day
        FROM archive WHERE type_rank IS NOT NULL AND solicitation_number IS NOT NULL GROUP BY ALL
    )
    WINDOW path AS (PARTITION BY solicitation_number ORDER BY day, type_rank)
)
SELECT from_ptype, to_ptype, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_ptype) AS move_share,
       avg(days) AS mean_days, median(days) AS median_days
FROM steps GROUP BY from_ptype, to_ptype
