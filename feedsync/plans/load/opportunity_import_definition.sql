WITH resolved AS (
    SELECT object_id, field_name,
           CASE field_name WHEN 'officeAddress.zipcode' THEN 'officeAddressZipcode'
                           WHEN 'officeAddress.city' THEN 'officeAddressCity'
                           WHEN 'officeAddress.state' THEN 'officeAddressState'
                           ELSE field_name END AS payload_column,
           count(pos)::INT AS matches, first(field_id ORDER BY pos) AS field_id
    FROM (
        SELECT object_id, unnest((SELECT list(field_name) FROM mapped_fields)) AS field_name
        FROM object_descriptions
    ) LEFT JOIN catalog USING (object_id, field_name)
    GROUP BY ALL
)
SELECT *, '{{CustomObject[' || object_id || '].Field[' || field_id || ']}}' AS field_reference,
       field_name = 'solicitationNumber' AS is_identifier,
       count(field_id) OVER (PARTITION BY object_id) = 22 AS complete
FROM resolved
