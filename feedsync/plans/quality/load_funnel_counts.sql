WITH counted AS (FROM archive_entries WHERE selected)
SELECT day AS posted_day, fetched, chosen AS selected,
       (SELECT count(*) FROM counted WHERE posted_day = day) AS entries,
       (SELECT count(*) FROM counted WHERE posted_day = day AND valid) AS valid_entries,
       (SELECT count(*) FROM counted WHERE posted_day = day AND valid AND role = 'primary')
           AS primaries,
       (SELECT count(*) FROM counted WHERE posted_day = day AND valid AND role = 'secondary')
           AS secondaries,
       (SELECT count(*) FROM pairs WHERE origin = 'archive' AND posted_day = day)
           AS opportunities_sent,
       (SELECT count(*) FROM sent_contacts WHERE origin = 'archive' AND posted_day = day)
           AS contacts_sent
FROM (
    SELECT posted_day AS day, count(*) AS fetched, count(*) FILTER (selected) AS chosen
    FROM archive GROUP BY ALL
)
