WITH mapping (column_name, payload_column, field) AS (VALUES
    ('email_address', 'EmailAddress', 'C_EmailAddress'),
    ('business_phone', 'BusinessPhone', 'C_BusPhone'),
    ('title', 'Title', 'C_Title'),
    ('first_name', 'FirstName', 'C_FirstName'),
    ('last_name', 'LastName', 'C_LastName'),
    ('zip_or_postal_code', 'ZiporPostalCode', 'C_Zip_Postal'),
    ('city', 'City', 'C_City'),
    ('state_or_province', 'StateorProvince', 'C_State_Prov'),
    ('department', 'department', 'C_Company'),
    ('sub_tier', 'subTier', 'C_Agency_Bureau1')
)
SELECT payload_column, '{{Contact.Field(' || field || ')}}' AS field_reference,
       payload_column = 'EmailAddress' AS is_identifier,
       count(DISTINCT upload_id) AS filled_uploads, max(length(value))::INT AS longest_value
FROM mapping LEFT JOIN (
    FROM contact_uploads
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (upload_id, posted_day, queued_at))))
) USING (column_name)
GROUP BY ALL
