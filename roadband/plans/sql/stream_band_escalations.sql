-- uses: writes
SELECT write_seq, accident_id, lag(predicted_risk) OVER w AS from_risk, predicted_risk AS to_risk,
       lag(write_seq) OVER w AS previous_seq, event_time
FROM writes WHERE predicted_risk IN ('LOW', 'MEDIUM', 'HIGH') WINDOW w AS (PARTITION BY accident_id ORDER BY write_seq)
QUALIFY from_risk || '>' || to_risk IN ('LOW>MEDIUM', 'LOW>HIGH', 'MEDIUM>HIGH')
