-- uses: messages
WITH sent AS (
    SELECT accident_id, seq, (latitude, longitude, severity) AS content,
           lag((latitude, longitude, severity)) OVER (PARTITION BY accident_id ORDER BY seq) AS earlier
    FROM messages WHERE storable
)
SELECT accident_id, count(*) AS deliveries, count(DISTINCT content) AS versions,
       count(*) FILTER (earlier IS NOT NULL AND content IS DISTINCT FROM earlier) AS changes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM sent GROUP BY 1 HAVING count(*) > 1
