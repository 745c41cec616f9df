SELECT * EXCLUDE (origin, place) REPLACE (
    landing_id::BIGINT AS landing_id,
    primary_landing_id::BIGINT AS primary_landing_id,
    secondary_landing_id::BIGINT AS secondary_landing_id)
FROM pairs WHERE origin = 'archive'
