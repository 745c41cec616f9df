WITH dated AS (
    SELECT *,
           row_number() OVER (PARTITION BY solicitation_number, ptype ORDER BY posted_day) = 1 AS opens,
           min(posted_day) FILTER (ptype IN ('o', 'k')) OVER (PARTITION BY solicitation_number)
               AS solicited_day
    FROM archive WHERE type_rank IS NOT NULL AND solicitation_number IS NOT NULL
)
SELECT solicitation_number, count(*) AS notice_count,
       min(posted_day) AS first_day, max(posted_day) AS last_day,
       string_agg(ptype, '>' ORDER BY posted_day, type_rank) FILTER (opens) AS stage_path,
       solicited_day,
       min(posted_day) FILTER (ptype = 'a' AND (solicited_day IS NULL OR posted_day >= solicited_day))
           AS award_day,
       (award_day - solicited_day)::INT AS days_to_award
FROM dated GROUP BY solicitation_number, solicited_day
