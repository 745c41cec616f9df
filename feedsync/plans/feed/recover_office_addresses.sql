WITH marked AS (
    SELECT *, coalesce(office_zipcode, office_city, office_state) IS NOT NULL AS addressed,
           office_zipcode || office_city || office_state IS NOT NULL AS complete
    FROM (
        SELECT landing_id, posted_day, department, sub_tier, office,
               if(regexp_matches(office_zipcode, '\S'), office_zipcode, NULL) AS office_zipcode,
               if(regexp_matches(office_city, '\S'), office_city, NULL) AS office_city,
               if(regexp_matches(office_state, '\S'), office_state, NULL) AS office_state
        FROM archive
    )
)
SELECT n.landing_id, s.office_zipcode, s.office_city, s.office_state,
       s.landing_id AS source_landing_id, (n.posted_day - s.posted_day)::INT AS days_old
FROM (FROM marked WHERE NOT addressed) n
LEFT JOIN (FROM marked WHERE addressed) s
    ON s.department = n.department AND s.sub_tier = n.sub_tier AND s.office = n.office
   AND s.posted_day <= n.posted_day
QUALIFY row_number() OVER (
    PARTITION BY n.landing_id ORDER BY s.complete DESC, s.posted_day DESC, s.landing_id DESC) = 1
