WITH searched AS (
    SELECT email AS raw_email, count(*) AS entries,
           regexp_extract_all(
               if(email LIKE '%@%', email, regexp_replace(email, ' at ', '@', 'gi')),
               '[\p{L}0-9._%+''-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+') AS found
    FROM archive_entries WHERE email IS NOT NULL GROUP BY email
)
SELECT DISTINCT raw_email, lower(unnest(if(found = [], [NULL], found))) AS address, entries
FROM searched WHERE found <> [raw_email]
