SELECT (3 - bit_count(grouping(department, sub_tier, office)))::INT AS depth,
       department, sub_tier, office, count(*) AS notice_count,
       count(*) FILTER (ptype IN ('r', 'p')) AS early_notices,
       count(*) FILTER (ptype = 'a') AS awards,
       count(DISTINCT solicitation_number) AS solicitations,
       count(DISTINCT lead_email) AS leads
FROM archive WHERE selected GROUP BY ROLLUP (department, sub_tier, office)
