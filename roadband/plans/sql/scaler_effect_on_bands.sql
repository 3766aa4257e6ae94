-- uses: raw_and_scaled_places AS places, scores
SELECT {band(s.p[1])} AS scaled_band, {band(r.p[1])} AS raw_band, count(*) AS messages,
       count(*) / sum(count(*)) OVER () AS share
FROM messages
LEFT JOIN (SELECT * FROM scores WHERE scaled) s USING (latitude, longitude)
LEFT JOIN (SELECT * FROM scores WHERE NOT scaled) r USING (latitude, longitude)
WHERE storable GROUP BY 1, 2
