SELECT email_key, count(DISTINCT email) AS spellings, count(*) AS entries,
       first(email ORDER BY uses DESC, email) AS usual_spelling,
       count(DISTINCT posted_day) FILTER (day_spellings > 1) AS collision_days
FROM (
    SELECT *, lower(trim(email, ' ')) AS email_key, count(*) OVER (PARTITION BY email) AS uses,
           count(DISTINCT email) OVER (PARTITION BY email_key, posted_day) AS day_spellings
    FROM archive_entries WHERE role = 'primary' AND valid
)
GROUP BY ALL HAVING spellings > 1
