SELECT source_table, source_id, pos, posted_day, ptype, type_rank,
       row_number() OVER (
           PARTITION BY posted_day ORDER BY type_rank, source_table DESC, source_id, pos) AS day_order,
       solicitation_number, title, active, ui_link
FROM (
    SELECT 'notices' AS source_table, landing_id AS source_id, 0 AS pos, * FROM notices
    UNION ALL BY NAME
    SELECT 'feed_pages' AS source_table, page_id AS source_id, * FROM page_notices
) JOIN ranks USING (ptype)
