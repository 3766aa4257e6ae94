-- uses: id_table
WITH placed AS (
    SELECT n AS cells_per_degree, floor(n * latitude)::INT AS cell_y, floor(n * longitude)::INT AS cell_x, id_table.*
    FROM id_table, (VALUES (1), (8), (64)) AS t(n) WHERE {located(latitude, longitude)}
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS accidents,
       count(*) FILTER (predicted_risk = 'HIGH') AS high_accidents,
       avg(latitude) AS centre_lat, avg(longitude) AS centre_lng,
       first(predicted_risk ORDER BY in_band DESC, predicted_risk) AS main_risk
FROM (SELECT *, count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, predicted_risk) AS in_band FROM placed)
GROUP BY 1, 2, 3
