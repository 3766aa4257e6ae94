-- uses: writes
WITH counted AS (
    SELECT accident_id, write_seq, predicted_risk, lag(predicted_risk) OVER w AS previous_risk,
           row_number() OVER w AS write_no,
           count(*) OVER (PARTITION BY accident_id) AS all_writes
    FROM writes WINDOW w AS (PARTITION BY accident_id ORDER BY write_seq)
)
SELECT accident_id, row_number() OVER w AS spell_no, predicted_risk, previous_risk, write_seq AS from_seq,
       lead(write_seq) OVER w AS until_seq, coalesce(lead(write_no) OVER w, all_writes + 1) - write_no AS writes
FROM counted WHERE predicted_risk IS DISTINCT FROM previous_risk
WINDOW w AS (PARTITION BY accident_id ORDER BY write_seq)
