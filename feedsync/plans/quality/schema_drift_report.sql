WITH
objects AS (FROM page_elements WHERE json_type(element) = 'OBJECT'),
expected_keys AS (
    SELECT list(DISTINCT split_part(field_name, '.', 1)) || ['pointOfContact'] AS names
    FROM mapped_fields WHERE field_name NOT LIKE 'primary%'
),
day_keys AS (
    SELECT DISTINCT posted_day, unnest(json_keys(element) || (FROM expected_keys)) AS json_key
    FROM objects
),
cells AS (
    SELECT posted_day, page_id, json_key, list_contains(json_keys(element), json_key) AS has_key,
           json_type((element::MAP(VARCHAR, JSON))[json_key]) AS json_kind,
           CASE WHEN json_kind = 'VARCHAR' THEN 'string'
                WHEN json_kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(json_kind)
                WHEN json_kind <> 'NULL' THEN 'number' END AS kind
    FROM day_keys JOIN objects USING (posted_day)
)
SELECT posted_day, json_key, list_contains((FROM expected_keys), json_key) AS expected,
       count(*) FILTER (has_key) AS present,
       count(*) FILTER (NOT has_key) AS absent,
       count(*) FILTER (has_key AND kind IS NULL) AS null_values,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
       count(DISTINCT page_id) - count(DISTINCT page_id) FILTER (has_key) AS pages_without
FROM cells GROUP BY posted_day, json_key
