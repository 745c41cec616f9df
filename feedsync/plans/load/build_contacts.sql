SELECT * EXCLUDE (origin, place) FROM sent_contacts WHERE origin = 'archive'
