-- uses: writes, latest_per_band
SELECT * FROM (
    SELECT (0, write_seq) AS write_seq, predicted_risk, accident_id, latitude, longitude, accident_time, actual_severity
    FROM writes
    UNION ALL
    SELECT (1, seq), predicted_risk, accident_id, latitude, longitude, accident_time, severity FROM latest_per_band
) QUALIFY row_number() OVER (PARTITION BY predicted_risk, accident_id ORDER BY write_seq DESC) = 1
