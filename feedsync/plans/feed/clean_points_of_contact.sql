SELECT landing_id, pos, solicitation_number, role AS contact_type, email, phone, title, full_name,
       name_words[1] AS first_name, name_words[-1] AS last_name, valid
FROM archive_entries
