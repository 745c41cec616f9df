SELECT *, first(leads) OVER (PARTITION BY cohort_week ORDER BY weeks_later) AS cohort_size,
       leads / cohort_size AS retention
FROM (
    SELECT cohort_week, ((posted_day - cohort_week) // 7)::INT AS weeks_later,
           count(DISTINCT lead_email) AS leads
    FROM (
        SELECT *, date_trunc('week', min(posted_day) OVER (PARTITION BY lead_email))::DATE AS cohort_week
        FROM archive WHERE lead_email IS NOT NULL
    )
    GROUP BY ALL
)
