-- uses: history
SELECT accident_uuid, predicted_risk, count(severity) AS past_reports, avg(severity) AS mean_severity,
       max(severity) AS max_severity
FROM stored_predictions LEFT JOIN (
    SELECT accident_uuid, predicted_risk, severity
    FROM (SELECT * FROM stored_predictions WHERE {located(latitude, longitude)})
    JOIN (SELECT * FROM history WHERE located AND severity BETWEEN 1 AND 4)
    ON start_lat BETWEEN latitude - 0.001 AND latitude + 0.001
    WHERE {metres(latitude, longitude, start_lat, start_lng)} <= 100
) USING (accident_uuid, predicted_risk)
GROUP BY 1, 2
