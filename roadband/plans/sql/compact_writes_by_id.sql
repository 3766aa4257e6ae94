-- uses: id_table
SELECT accident_id, write_seq, predicted_risk, risk_value, accident_time, latitude, longitude, actual_severity,
       event_time,
       (SELECT count(*) - 1 FROM writes w WHERE w.accident_id = t.accident_id) AS superseded_writes
FROM id_table t
