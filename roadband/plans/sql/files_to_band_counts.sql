-- uses: record_places AS places, scores
SELECT {band(p[1])} AS predicted_risk, count(*) AS messages, count(DISTINCT accident_id) AS stored_rows,
       count(DISTINCT accident_id) / sum(count(DISTINCT accident_id)) OVER () AS share
FROM csv_records LEFT JOIN scores USING (latitude, longitude)
WHERE valid AND accident_id IS NOT NULL GROUP BY 1
