WITH
won AS (FROM awards WHERE posted_day < '2020-12-22'),
latest AS (
    FROM archive n
    WHERE posted_day < '2020-12-22' AND solicitation_number IS NOT NULL
      AND NOT EXISTS (FROM won WHERE won.solicitation_number = n.solicitation_number)
    QUALIFY NOT bool_or(ptype = 'a') OVER (PARTITION BY solicitation_number)
        AND row_number() OVER (
            PARTITION BY solicitation_number ORDER BY posted_day DESC, landing_id DESC) = 1
),
matched AS (
    SELECT vendor_name, c.solicitation_number, c.posted_day, c.title, c.department, c.naics_code,
           count(*) AS industry_awards,
           count(*) FILTER (won.department = c.department) AS department_awards
    FROM latest c JOIN won ON won.naics_code = c.industry
    WHERE vendor_name IS NOT NULL AND selected AND ptype IN ('r', 'p', 'o', 'k')
      AND (closing_day IS NULL OR closing_day >= '2020-12-22')
    GROUP BY ALL
)
SELECT vendor_name,
       row_number() OVER (
           PARTITION BY vendor_name
           ORDER BY department_awards DESC, industry_awards DESC, posted_day DESC, solicitation_number
       )::INT AS match_rank,
       * EXCLUDE (vendor_name)
FROM matched
QUALIFY match_rank <= 10
