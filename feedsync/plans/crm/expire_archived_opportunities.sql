SELECT record_id, solicitation_number,
       CASE WHEN r.active IS DISTINCT FROM 'Yes' THEN NULL
            WHEN n.active = 'No' AND (r.posted_day IS NULL OR r.posted_day <= n.posted_day)
                THEN 'withdrawn'
            WHEN regexp_full_match(r.archive_date, '\d{4}-\d\d-\d\d')
                 AND try_cast(r.archive_date AS DATE) BETWEEN '0001-01-01' AND '2020-12-21'
                THEN 'expired' END AS reason,
       if(reason IS NULL, r.active, 'No') AS active
FROM crm_opportunities r LEFT JOIN (
    FROM notices
    QUALIFY row_number() OVER (
        PARTITION BY solicitation_number ORDER BY posted_day DESC, fetched_at DESC, landing_id DESC) = 1
) n USING (solicitation_number)
