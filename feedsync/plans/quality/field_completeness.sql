WITH fields AS (
    SELECT posted_day, ptype, unnest(notice),
           list_filter(point_of_contact, lambda e: e.type = 'primary')[1].email AS primary_email,
           list_filter(point_of_contact, lambda e: e.type = 'primary')[1].phone AS primary_phone,
           list_filter(point_of_contact, lambda e: e.type = 'secondary')[1].email AS secondary_email
    FROM any_notices WHERE origin = 'archive'
)
SELECT posted_day, ptype, field_name, count(*) AS notice_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       (notice_count - null_count - blank_count) / notice_count AS filled_share,
       filled_share = 0 AS wholly_missing
FROM fields UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (posted_day, ptype))))
GROUP BY posted_day, ptype, field_name
