SELECT landing_id, posted_day, ptype, solicitation_number,
       CASE WHEN type_rank IS NULL THEN 'other_type'
            WHEN NOT selected THEN 'inactive'
            WHEN solicitation_number IS NULL THEN 'no_number'
            WHEN coalesce(len(point_of_contact), 0) = 0 THEN 'no_contacts'
            WHEN list_filter(point_of_contact, lambda e: e.type = 'primary') = [] THEN 'no_primary'
            ELSE 'bad_email' END AS reason
FROM archive
WHERE landing_id NOT IN (SELECT landing_id FROM pairs WHERE origin = 'archive')
