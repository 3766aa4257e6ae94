-- uses: id_table
WITH cells AS (
    SELECT coalesce(band, 'ALL') AS predicted_risk, coalesce(grade, 'ALL') AS severity_group, count(*) AS accidents,
           avg(value) AS mean_risk_value
    FROM (SELECT predicted_risk AS band,
                 CASE WHEN actual_severity BETWEEN 1 AND 4 THEN actual_severity::VARCHAR ELSE 'other' END AS grade,
                 CASE WHEN predicted_risk <> 'ERROR' AND isfinite(risk_value) THEN risk_value END AS value
          FROM id_table)
    GROUP BY CUBE (band, grade) HAVING count(*) > 0
)
SELECT predicted_risk, c.severity_group, c.accidents, c.accidents / t.accidents AS share_of_band, c.mean_risk_value
FROM cells c JOIN cells t USING (predicted_risk) WHERE t.severity_group = 'ALL'
