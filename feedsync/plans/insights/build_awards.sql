SELECT a.*, (
    SELECT min(record_id) FROM crm_opportunities r
    WHERE r.solicitation_number = a.solicitation_number
) AS record_id
FROM awards a
