-- uses: messages
SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until,
       (epoch_us(received_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM messages QUALIFY silent_seconds >= 1800
