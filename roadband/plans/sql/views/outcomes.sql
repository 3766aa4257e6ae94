-- uses: id_table
SELECT accident_time, risk_value, (actual_severity = 1)::INT AS outcome
FROM id_table
WHERE predicted_risk <> 'ERROR' AND isfinite(risk_value) AND risk_value BETWEEN 0 AND 1 AND actual_severity BETWEEN 1
    AND 4
