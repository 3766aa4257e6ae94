-- uses: latest_scored_messages
SELECT accident_id, seq, predicted_risk, risk_value, accident_time, latitude, longitude, severity AS actual_severity,
       event_time
FROM latest_scored_messages
