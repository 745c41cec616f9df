SELECT landing_id::BIGINT AS landing_id, posted_day, ptype, unnest(notice)
FROM any_notices
WHERE origin = 'archive' AND selected AND posted_day BETWEEN '2020-09-01' AND '2020-09-30'
