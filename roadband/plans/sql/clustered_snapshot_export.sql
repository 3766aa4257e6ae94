-- uses: stored_rows
SELECT predicted_risk, accident_uuid, row_number() OVER (PARTITION BY predicted_risk ORDER BY accident_uuid) AS row_no,
       accident_time, latitude, longitude, actual_severity, event_time
FROM stored_rows
