-- uses: writes
SELECT time_bucket(INTERVAL 15 MINUTE, accident_time) - to_minutes(back) AS window_start,
       floor(4 * latitude)::INT AS cell_y,
       floor(4 * longitude)::INT AS cell_x, count(DISTINCT accident_id) AS accidents, min(accident_time) AS first_time,
       max(accident_time) AS last_time
FROM writes, generate_series(0, 45, 15) AS t(back)
WHERE predicted_risk = 'HIGH' AND accident_time IS NOT NULL AND {located(latitude, longitude)}
GROUP BY 1, 2, 3 HAVING accidents >= 2
