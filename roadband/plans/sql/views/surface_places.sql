-- uses: history, current_model
SELECT DISTINCT model_version, true AS scaled, (floor(32 * start_lat) + dy + 0.5) / 32 AS latitude,
       (floor(32 * start_lng) + dx + 0.5) / 32 AS longitude
FROM history, current_model, generate_series(-1, 1) AS y(dy), generate_series(-1, 1) AS x(dx) WHERE located
