-- uses: band_table
SELECT predicted_risk, accident_uuid, write_seq, accident_time, latitude, longitude, actual_severity, event_time
FROM band_table
