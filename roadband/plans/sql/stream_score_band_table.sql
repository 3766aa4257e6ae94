-- uses: latest_per_band
SELECT predicted_risk, {uuid(accident_id)} AS accident_uuid, seq, accident_time, latitude, longitude,
       severity AS actual_severity, event_time
FROM latest_per_band
