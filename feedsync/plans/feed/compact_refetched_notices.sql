SELECT n.landing_id, n.posted_day, n.ptype, ui_link, n.solicitation_number, title, active,
       count(*) OVER fetched AS fetches,
       first(n.landing_id) OVER (fetched ORDER BY fetched_at, n.landing_id) AS first_landing_id,
       count(DISTINCT notice) OVER fetched > 1 AS changed
FROM notices n JOIN any_notices a ON a.origin = 'archive' AND a.landing_id = n.landing_id
WINDOW fetched AS (PARTITION BY n.posted_day, n.ptype, ui_link, if(ui_link IS NULL, n.landing_id, 0))
QUALIFY row_number() OVER (fetched ORDER BY fetched_at DESC, n.landing_id DESC) = 1
