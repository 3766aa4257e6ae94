-- uses: scored_history
SELECT floor(start_lat)::INT AS cell_y, floor(start_lng)::INT AS cell_x, count(*) AS test_rows, avg(loss) AS loss,
       avg(hit) AS accuracy, avg(p[1]) AS mean_risk_value, avg((severity = 1)::INT) AS observed_rate
FROM scored_history WHERE is_current AND usable AND held_out GROUP BY 1, 2
