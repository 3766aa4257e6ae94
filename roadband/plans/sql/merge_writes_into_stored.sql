-- uses: stored_rows, band_table
SELECT predicted_risk, accident_uuid, accident_time, latitude, longitude, actual_severity, event_time, 'kept' AS outcome
FROM stored_rows ANTI JOIN band_table USING (predicted_risk, accident_uuid)
UNION ALL
SELECT predicted_risk, accident_uuid, w.accident_time, w.latitude, w.longitude, w.actual_severity, w.event_time,
       CASE WHEN s.actual_severity IS NULL THEN 'inserted' ELSE 'updated' END
FROM band_table w LEFT JOIN stored_rows s USING (predicted_risk, accident_uuid)
