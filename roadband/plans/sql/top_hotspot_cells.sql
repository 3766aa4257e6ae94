-- uses: history
SELECT start_year,
       row_number() OVER (PARTITION BY start_year ORDER BY severe_accidents DESC, accidents DESC, cell_y, cell_x)::INT
           AS row_no,
       cell_y, cell_x, severe_accidents, accidents
FROM (
    SELECT year(start_time)::INT AS start_year, floor(64 * start_lat)::INT AS cell_y,
           floor(64 * start_lng)::INT AS cell_x,
           count(DISTINCT accident_id) FILTER (severity >= 3) AS severe_accidents,
           count(DISTINCT accident_id) AS accidents
    FROM history WHERE usable AND start_time IS NOT NULL GROUP BY 1, 2, 3
) WHERE severe_accidents > 0 QUALIFY row_no <= 100
