SELECT department, sub_tier,
       (row_number() OVER (agency ORDER BY solicitations DESC, naics_code))::INT AS industry_rank,
       naics_code, solicitations, solicitations / sum(solicitations) OVER agency AS agency_share
FROM (
    SELECT department, sub_tier, naics_code, count(DISTINCT solicitation_number) AS solicitations
    FROM archive WHERE selected AND solicitation_number IS NOT NULL AND industry IS NOT NULL
    GROUP BY ALL
)
WINDOW agency AS (PARTITION BY department, sub_tier)
QUALIFY industry_rank <= 5
