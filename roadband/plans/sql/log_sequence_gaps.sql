-- uses: messages
SELECT lag(seq) OVER w AS after_seq, seq AS before_seq, seq - lag(seq) OVER w - 1 AS missing,
       lag(received_at) OVER w AS last_received_at, received_at AS next_received_at
FROM messages WINDOW w AS (ORDER BY seq) QUALIFY missing > 0
