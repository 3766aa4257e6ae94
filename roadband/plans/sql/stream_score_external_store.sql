-- uses: stored_rows, latest_per_band
WITH delivered AS (
    SELECT predicted_risk, {uuid(accident_id)} AS accident_uuid, accident_time, latitude, longitude,
           severity AS actual_severity, event_time
    FROM latest_per_band
)
SELECT * FROM delivered
UNION ALL BY NAME
SELECT * FROM stored_rows ANTI JOIN delivered USING (predicted_risk, accident_uuid)
