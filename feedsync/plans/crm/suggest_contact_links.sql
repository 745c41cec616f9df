WITH
known AS (
    SELECT lower(email_address) AS candidate_email, min(contact_id) AS contact_id
    FROM crm_contacts WHERE len(string_split(email_address, '@')) = 2 GROUP BY ALL
),
orphans AS (
    SELECT lower(primary_email) AS orphan_email, count(*) AS opportunities
    FROM crm_opportunities
    WHERE len(string_split(primary_email, '@')) = 2
      AND lower(primary_email) NOT IN (SELECT candidate_email FROM known)
    GROUP BY ALL
),
compared AS (
    SELECT *, split_part(orphan_email, '@', 1) AS a, split_part(candidate_email, '@', 1) AS b
    FROM orphans JOIN known ON split_part(orphan_email, '@', 2) = split_part(candidate_email, '@', 2)
)
SELECT orphan_email, candidate_email, contact_id, opportunities,
       count(*) OVER (PARTITION BY orphan_email) AS candidates
FROM compared
WHERE abs(length(a) - length(b)) <= 1
  AND list_filter(range(length(a) + 1), lambda i: left(a, i) = left(b, i) AND (
      substr(a, i + 2) = substr(b, i + 2)
      OR substr(a, i + 1) = substr(b, i + 2)
      OR substr(a, i + 2) = substr(b, i + 1))) <> []
