WITH fixed AS (
    SELECT record_id,
           nullif(nullif(COLUMNS(* EXCLUDE (record_id, contact_id, posted_day, primary_first_name,
                                            primary_last_name, nameless)), 'nan'), 'None'),
           if(nameless, NULL, primary_first_name) AS primary_first_name,
           if(nameless, NULL, primary_last_name) AS primary_last_name
    FROM (
        SELECT *, primary_first_name = 'Nan' AND primary_last_name = 'Nan'
                  OR primary_first_name = 'None' AND primary_last_name = 'None' AS nameless
        FROM crm_opportunities
    )
)
SELECT * EXCLUDE (filled_before, filled), (filled_before - filled)::INT AS repaired
FROM (SELECT *, list_count([*COLUMNS(* EXCLUDE (record_id))]) AS filled FROM fixed)
JOIN (
    SELECT record_id,
           list_count([*COLUMNS(* EXCLUDE (record_id, contact_id, posted_day))]) AS filled_before
    FROM crm_opportunities
) USING (record_id)
