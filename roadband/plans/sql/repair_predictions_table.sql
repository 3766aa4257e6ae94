-- uses: stored_rows, writes, latest_per_band
WITH loaded AS (
    SELECT *, 0 AS stage, 0 AS position FROM stored_rows
    UNION ALL BY NAME
    SELECT * EXCLUDE (write_seq, accident_id, risk_value), {uuid(accident_id)} AS accident_uuid,
           CASE WHEN event_time < '2024-03-15' THEN 1 ELSE 2 END AS stage, write_seq AS position
    FROM writes
), sent AS (
    SELECT predicted_risk, {uuid(accident_id)} AS accident_uuid, accident_time, latitude, longitude,
           severity AS actual_severity, event_time, 3 AS stage, seq AS position
    FROM latest_per_band
), every_write AS (
    SELECT * FROM loaded
    UNION ALL BY NAME
    SELECT * FROM sent ANTI JOIN (SELECT * FROM loaded WHERE stage <= 1) USING (accident_uuid)
)
SELECT predicted_risk, accident_uuid, accident_time, latitude, longitude, actual_severity, event_time,
       CASE WHEN stage < 3 THEN 'kept' WHEN count(*) OVER same_key > 1 THEN 'updated' ELSE 'inserted' END AS outcome
FROM every_write
WINDOW same_key AS (PARTITION BY predicted_risk, accident_uuid)
QUALIFY row_number() OVER (same_key ORDER BY stage DESC, position DESC) = 1
