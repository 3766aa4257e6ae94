-- uses: writes
SELECT predicted_risk,
       CASE WHEN isnan(risk_value) OR risk_value NOT BETWEEN 0 AND 1 THEN 'ERROR'
            WHEN predicted_risk = 'ERROR' AND risk_value = 0 THEN 'ERROR'
            ELSE {band(risk_value)} END AS expected_risk,
       count(*) AS writes, min(write_seq) AS first_seq, max(write_seq) AS last_seq
FROM writes WHERE predicted_risk <> expected_risk GROUP BY 1, 2
