WITH typed AS (
    SELECT *, list_transform([posted_date, archive_date], lambda t: CASE
        WHEN regexp_full_match(t, '(?s)\d{4}-\d\d-\d\d([ T].*)?') AND t[:4] <> '0000'
            THEN try_cast(t[:10] AS DATE)
        WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') AND t[7:] <> '0000'
            THEN try_cast(concat_ws('-', t[7:], t[:2], t[4:5]) AS DATE) END) AS days
    FROM notices
)
SELECT landing_id, days[1] AS posted_on, days[2] AS archive_on,
       (archive_on - posted_day)::INT AS open_days,
       CASE WHEN posted_on IS NULL THEN 'posted_unreadable'
            WHEN posted_on <> posted_day THEN 'posted_mismatch'
            WHEN coalesce(archive_date, '') = '' THEN 'archive_missing'
            WHEN archive_on IS NULL THEN 'archive_unreadable'
            WHEN open_days < 0 THEN 'closes_before_posting' END AS problem
FROM typed
