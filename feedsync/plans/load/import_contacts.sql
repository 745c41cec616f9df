SELECT * EXCLUDE (origin) FROM merged_contacts WHERE origin = 'queue'
