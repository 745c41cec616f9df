SELECT * EXCLUDE (point_of_contact),
       coalesce(len(point_of_contact), 0)::INT AS entries,
       point_of_contact[1].email AS first_email
FROM page_notices
