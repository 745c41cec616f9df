SELECT posted_day, 27 AS key_count,
       * EXCLUDE (origin, place, landing_id, primary_landing_id, primary_pos, secondary_landing_id,
                  secondary_pos, posted_day, ptype)
FROM pairs WHERE origin = 'pages'
