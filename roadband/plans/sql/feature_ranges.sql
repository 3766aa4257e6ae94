-- uses: history
WITH features AS (
    SELECT held_out, unnest(['start_lat', 'start_lng']) AS feature, unnest([start_lat, start_lng]) AS value
    FROM history WHERE usable
), bounds AS (
    SELECT feature, min(value) AS min_value, max(value) AS max_value FROM features WHERE NOT held_out GROUP BY 1
)
SELECT feature, min_value, max_value, count(*) FILTER (NOT held_out) AS train_rows,
       count(*) FILTER (held_out) AS test_rows,
       count(*) FILTER (held_out AND value NOT BETWEEN min_value AND max_value) AS test_outside
FROM (VALUES ('start_lat'), ('start_lng')) AS f(feature) LEFT JOIN bounds USING (feature)
LEFT JOIN features USING (feature)
GROUP BY 1, 2, 3
