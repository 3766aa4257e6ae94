-- uses: messages
SELECT seq, received_at,
       CASE WHEN coalesce(accident_id, start_time_text, event_time_text) IS NULL
                 AND coalesce(latitude, longitude, severity) IS NULL THEN 'unreadable'
            WHEN accident_id IS NULL THEN 'id' WHEN latitude IS NULL THEN 'latitude'
            WHEN longitude IS NULL THEN 'longitude' ELSE 'severity' END AS reason,
       accident_id, payload_size
FROM messages WHERE NOT storable
