SELECT accident_id, make_timestamp(epoch_us(start_time)) AS start_time, start_lat, start_lng, severity, description,
       {located(start_lat, start_lng)} AS located,
       located AND accident_id IS NOT NULL AND coalesce(severity IN (1, 2, 3, 4), false) AS usable,
       md5('42:' || accident_id) < '33333333' AS held_out
FROM accident_history
