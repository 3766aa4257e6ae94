-- uses: writes
SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY write_seq DESC) = 1
