-- uses: latest_scored_messages
SELECT accident_id, coalesce(p[3] + p[4], 0) AS severe_value, {band(p[3] + p[4])} AS severe_band,
       predicted_risk AS default_band, severity AS actual_severity
FROM latest_scored_messages
