-- uses: messages
SELECT seq, accident_id, start_time_text, latitude, longitude, severity, event_time_text, accident_time, event_time
FROM messages
