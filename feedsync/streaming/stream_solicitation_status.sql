SELECT solicitation_number, ptype AS current_ptype, posted_day AS current_day, title, active,
       min(posted_day) OVER same AS first_day,
       count(*) OVER same AS notice_count,
       (count(DISTINCT ptype) OVER same)::INT AS stages,
       bool_or(ptype = 'a') OVER same AS awarded
FROM archive WHERE type_rank IS NOT NULL AND solicitation_number IS NOT NULL
WINDOW same AS (PARTITION BY solicitation_number)
QUALIFY row_number() OVER (same ORDER BY posted_day DESC, type_rank DESC, landing_id DESC) = 1
