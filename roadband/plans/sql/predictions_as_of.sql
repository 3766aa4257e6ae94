-- uses: id_table
SELECT accident_id, v.write_seq, v.predicted_risk, v.risk_value, v.actual_severity, t.predicted_risk AS current_risk,
       (SELECT count(*) FROM writes w WHERE w.accident_id = v.accident_id AND w.write_seq > v.write_seq) AS later_writes
FROM (SELECT * FROM writes WHERE event_time < TIMESTAMP '2024-03-08'
      QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY write_seq DESC) = 1) v
JOIN id_table t USING (accident_id)
