-- uses: surface_places AS places, scores
SELECT cell_y, cell_x, coalesce(n, 0) AS past_reports, p[1] AS risk_value, {band(p[1])} AS predicted_risk
FROM (SELECT floor(32 * latitude)::INT AS cell_y, floor(32 * longitude)::INT AS cell_x, p FROM scores)
LEFT JOIN (SELECT floor(32 * start_lat)::INT AS cell_y, floor(32 * start_lng)::INT AS cell_x, count(*) AS n
           FROM history WHERE located GROUP BY 1, 2) USING (cell_y, cell_x)
