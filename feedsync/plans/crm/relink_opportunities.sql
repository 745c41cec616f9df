SELECT record_id, old_contact_id, new_contact_id, matches,
       CASE WHEN old_contact_id IS NULL THEN if(new_contact_id IS NULL, 'unlinked', 'added')
            WHEN new_contact_id IS NULL THEN 'removed'
            ELSE if(old_contact_id = new_contact_id, 'unchanged', 'moved') END AS outcome,
       old_contact_id IS NOT NULL AND old_contact_id NOT IN (SELECT contact_id FROM crm_contacts)
           AS was_dangling
FROM (
    SELECT record_id, r.contact_id AS old_contact_id, min(c.contact_id) AS new_contact_id,
           count(c.contact_id) AS matches
    FROM crm_opportunities r LEFT JOIN crm_contacts c ON lower(email_address) = lower(primary_email)
    GROUP BY ALL
)
