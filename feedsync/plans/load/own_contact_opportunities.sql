SELECT landing_id, solicitation_number, title,
       own_primaries[1].email AS primary_email,
       own_primaries[1].phone AS primary_phone,
       own_primaries[1].full_name AS primary_full_name,
       own_secondaries[1].email AS secondary_email,
       own_secondaries[1].phone AS secondary_phone,
       own_secondaries[1].full_name AS secondary_full_name,
       (len(own_primaries[2:]) + len(own_secondaries[2:]))::INT AS further_contacts
FROM archive WHERE selected AND lead_email IS NOT NULL
