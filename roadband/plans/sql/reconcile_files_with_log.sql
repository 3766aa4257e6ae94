-- uses: csv_records, messages
WITH filed AS (SELECT * FROM csv_records WHERE valid AND accident_id IS NOT NULL),
     sent AS (SELECT * FROM messages WHERE storable),
     agreed AS (SELECT accident_id FROM filed SEMI JOIN sent USING (accident_id, latitude, longitude, severity))
SELECT accident_id, coalesce(f.n, 0) AS records, coalesce(s.n, 0) AS messages,
       CASE WHEN s.n IS NULL THEN 'files_only' WHEN f.n IS NULL THEN 'log_only'
            WHEN accident_id IN (SELECT accident_id FROM agreed) THEN 'matched' ELSE 'differs' END AS status
FROM (SELECT accident_id, count(*) AS n FROM filed GROUP BY 1) f
FULL JOIN (SELECT accident_id, count(*) AS n FROM sent GROUP BY 1) s USING (accident_id)
