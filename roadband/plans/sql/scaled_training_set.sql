-- uses: history
SELECT accident_id, CASE WHEN held_out THEN 'test' ELSE 'train' END AS split,
       CASE WHEN lat_min IS NOT NULL THEN [(start_lat - lat_min) / coalesce(nullif(lat_max - lat_min, 0), 1),
                                           (start_lng - lng_min) / coalesce(nullif(lng_max - lng_min, 0), 1)] END
                                               AS features,
       severity - 1 AS label
FROM history, (SELECT min(start_lat) AS lat_min, max(start_lat) AS lat_max, min(start_lng) AS lng_min,
    max(start_lng) AS lng_max
               FROM history WHERE usable AND NOT held_out)
WHERE usable
