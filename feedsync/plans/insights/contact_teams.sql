WITH RECURSIVE
members AS (
    SELECT landing_id, lower(trim(email, ' ')) AS member FROM archive_entries
    WHERE role IN ('primary', 'secondary') AND regexp_full_match(member, '[^ @]+@[^ @]+')
),
links AS (SELECT DISTINCT a.member AS a, b.member AS b FROM members a JOIN members b USING (landing_id)),
reached AS (
    SELECT a AS email_key, min(b) AS start FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, start FROM reached JOIN links ON a = email_key WHERE start < b
)
SELECT email_key, team_key, count(*) OVER (PARTITION BY team_key) AS team_size,
       (SELECT count(*) FROM links WHERE a = email_key AND b <> a) AS colleagues
FROM (SELECT email_key, min(start) AS team_key FROM reached GROUP BY ALL)
