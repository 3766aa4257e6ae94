-- uses: csv_records, history
WITH winners AS (
    SELECT * FROM csv_records WHERE valid AND accident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY file_id DESC, record_no DESC) = 1
)
SELECT accident_id, start_time, start_lat, start_lng, severity, 'kept' AS origin
FROM history ANTI JOIN winners USING (accident_id)
UNION ALL
SELECT accident_id, {time(start_time_text)}, latitude, longitude, severity,
       CASE WHEN accident_id IN (SELECT accident_id FROM history) THEN 'updated' ELSE 'inserted' END
FROM winners
