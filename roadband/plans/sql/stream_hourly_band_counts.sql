-- uses: writes
SELECT date_trunc('hour', accident_time) AS hour_start, predicted_risk, count(DISTINCT accident_id) AS accidents,
       max(actual_severity) AS max_severity
FROM writes WHERE accident_time IS NOT NULL GROUP BY 1, 2
