SELECT * EXCLUDE (origin, contact_id) FROM merged_opportunities WHERE origin = 'pages'
