WITH
new_emails AS (
    SELECT min(posted_day) AS posted_day
    FROM (FROM sent_contacts WHERE origin = 'pages') s
    ANTI JOIN crm_contacts c ON lower(c.email_address) = lower(s.email_address)
    GROUP BY lower(s.email_address)
),
new_numbers AS (
    SELECT min(posted_day) AS posted_day
    FROM (FROM pairs WHERE origin = 'pages') ANTI JOIN crm_opportunities USING (solicitation_number)
    GROUP BY solicitation_number
)
SELECT day AS posted_day, good_pages, bad_pages,
       (SELECT count(*) FROM pairs WHERE origin = 'pages' AND posted_day = day) AS opportunities_sent,
       (SELECT count(*) FROM sent_contacts WHERE origin = 'pages' AND posted_day = day)
           AS contacts_sent,
       (SELECT count(*) FROM new_emails WHERE posted_day = day) AS contacts_inserted,
       (SELECT count(*) FROM new_numbers WHERE posted_day = day) AS opportunities_inserted,
       (SELECT count(*) FROM merged_contacts WHERE origin = 'pages' AND posted_day = day)
           AS contacts_held,
       (SELECT count(*) FROM merged_opportunities WHERE origin = 'pages' AND posted_day = day)
           AS opportunities_held
FROM (
    SELECT posted_day AS day, count(*) FILTER (good) AS good_pages,
           count(*) FILTER (NOT good) AS bad_pages
    FROM judged_pages GROUP BY ALL
)
