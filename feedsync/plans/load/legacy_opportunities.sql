SELECT * EXCLUDE (origin, place, filler) REPLACE (
    landing_id::BIGINT AS landing_id,
    primary_landing_id::BIGINT AS primary_landing_id,
    secondary_landing_id::BIGINT AS secondary_landing_id,
    coalesce(secondary_email, filler) AS secondary_email,
    coalesce(secondary_phone, filler) AS secondary_phone,
    coalesce(secondary_title, filler) AS secondary_title,
    coalesce(secondary_first_name, filler) AS secondary_first_name,
    coalesce(secondary_last_name, filler) AS secondary_last_name)
FROM (SELECT *, if(ptype = 'r', NULL, 'nan') AS filler FROM pairs WHERE origin = 'legacy')
