-- uses: messages
SELECT seq, received_at, accident_id, latitude, longitude, severity FROM messages WHERE storable
QUALIFY row_number() OVER (PARTITION BY accident_id, latitude, longitude, severity ORDER BY seq) = 1
