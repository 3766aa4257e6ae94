-- uses: writes
SELECT *, {uuid(accident_id)} AS accident_uuid
FROM writes QUALIFY row_number() OVER (PARTITION BY predicted_risk, accident_id ORDER BY write_seq DESC) = 1
