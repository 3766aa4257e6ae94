-- uses: messages
SELECT * FROM messages WHERE storable QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY seq DESC) = 1
