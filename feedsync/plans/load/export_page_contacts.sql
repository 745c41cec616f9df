SELECT posted_day, 10 AS key_count, * EXCLUDE (origin, place, posted_day)
FROM sent_contacts WHERE origin = 'pages'
