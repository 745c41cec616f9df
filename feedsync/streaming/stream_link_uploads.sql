SELECT o.upload_id, c.upload_id AS contact_upload_id,
       CASE WHEN c.upload_id IS NULL THEN 'unlinked'
            WHEN c.queued_at <= o.queued_at THEN 'ready'
            ELSE 'waited' END AS outcome,
       CASE outcome WHEN 'ready' THEN 0
                    WHEN 'waited' THEN (epoch_us(c.queued_at) - epoch_us(o.queued_at)) // 1000000
       END AS wait_seconds
FROM opportunity_uploads o
LEFT JOIN contact_uploads c
    ON c.posted_day = o.posted_day AND lower(c.email_address) = lower(o.primary_email)
   AND c.queued_at <= o.queued_at + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY o.upload_id ORDER BY c.queued_at, c.upload_id) = 1
