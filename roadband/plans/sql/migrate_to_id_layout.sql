-- uses: newest_stored, csv_records, messages
WITH ids AS (SELECT accident_id FROM csv_records UNION SELECT accident_id FROM messages),
     known AS (SELECT accident_id, {uuid(accident_id)} AS accident_uuid FROM ids WHERE accident_id IS NOT NULL)
SELECT accident_uuid, accident_id, if(accident_id IS NULL, 'unmatched', 'migrated') AS outcome, predicted_risk,
       accident_time, latitude, longitude, actual_severity, event_time,
       (SELECT count(*) FROM stored_rows s WHERE s.accident_uuid = n.accident_uuid) AS stored_rows
FROM newest_stored n LEFT JOIN known USING (accident_uuid)
