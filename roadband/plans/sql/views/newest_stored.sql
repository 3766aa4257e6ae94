-- uses: stored_rows
SELECT * FROM stored_rows
QUALIFY row_number() OVER (PARTITION BY accident_uuid ORDER BY event_time DESC NULLS LAST, predicted_risk) = 1
