SELECT DISTINCT upload_id, field_name, field_id, field_value
FROM (
    FROM opportunity_uploads
    UNPIVOT INCLUDE NULLS (
        field_value FOR column_name IN (COLUMNS(* EXCLUDE (upload_id, posted_day, queued_at))))
)
JOIN mapped_fields USING (column_name)
JOIN (
    SELECT field_name, first(field_id ORDER BY pos) AS field_id
    FROM catalog WHERE object_id = '58' GROUP BY ALL
) USING (field_name)
