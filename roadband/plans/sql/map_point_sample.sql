-- uses: stored_rows
SELECT accident_uuid, predicted_risk, cell_y, cell_x, latitude, longitude, accident_time, actual_severity,
       count(*) OVER stratum / least(count(*) OVER stratum, 5) AS weight
FROM (SELECT *, floor(latitude / 4)::INT AS cell_y, floor(longitude / 4)::INT AS cell_x
      FROM stored_rows WHERE {located(latitude, longitude)})
WINDOW stratum AS (PARTITION BY predicted_risk, cell_y, cell_x)
QUALIFY row_number() OVER (PARTITION BY predicted_risk, cell_y, cell_x ORDER BY accident_uuid) <= 5
