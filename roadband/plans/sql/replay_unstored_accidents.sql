-- uses: latest_per_band
SELECT * EXCLUDE (accident_id) FROM (
    SELECT accident_id, predicted_risk, {uuid(accident_id)} AS accident_uuid, seq AS write_seq, accident_time,
           latitude, longitude, severity AS actual_severity, event_time
    FROM latest_per_band
) ANTI JOIN prediction_writes USING (accident_id) ANTI JOIN stored_predictions USING (accident_uuid)
