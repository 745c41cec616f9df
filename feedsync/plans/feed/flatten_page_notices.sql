WITH RECURSIVE reached AS (
    SELECT page_id, pos, []::VARCHAR[] AS path, element AS value
    FROM page_elements WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT page_id, pos, list_append(path, member.key), coalesce(member.value, 'null'::JSON)
    FROM (
        SELECT page_id, pos, path, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS member
        FROM reached WHERE json_type(value) = 'OBJECT'
    )
)
SELECT page_id, pos, array_to_string(path, '.') AS field_path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BOOLEAN', 'NULL', 'ARRAY') THEN lower(json_type(value))
            ELSE 'number' END AS kind,
       CASE WHEN kind <> 'array' THEN value ->> '$' END AS field_value,
       CASE WHEN kind = 'array' THEN json_array_length(value)::INT END AS elements
FROM reached WHERE json_type(value) <> 'OBJECT'
