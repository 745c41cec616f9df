SELECT landing_id, posted_day, ptype,
       (row_number() OVER (PARTITION BY posted_day, ptype ORDER BY landing_id))::INT AS slice_rank,
       solicitation_number, title
FROM archive WHERE selected
QUALIFY slice_rank <= 1000
