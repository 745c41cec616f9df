SELECT posted_day, ptype, solicitation_number,
       count(DISTINCT landing_id) AS notice_count,
       count(DISTINCT (primary_landing_id, primary_pos)) AS primaries,
       count(DISTINCT (secondary_landing_id, secondary_pos)) FILTER (secondary_pos IS NOT NULL)
           AS secondaries,
       count(*) AS opportunity_rows,
       count(DISTINCT lower(primary_email)) AS primary_emails,
       count(DISTINCT (landing_id, lower(primary_email))) FILTER (NOT own) AS foreign_pairs
FROM (
    SELECT *, bool_or(landing_id = primary_landing_id) OVER (
        PARTITION BY landing_id, lower(primary_email)) AS own
    FROM pairs WHERE origin = 'archive'
)
GROUP BY ALL HAVING count(*) > 1
