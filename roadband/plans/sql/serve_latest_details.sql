-- uses: id_table
SELECT row_number() OVER (ORDER BY write_seq DESC)::INT AS row_no, * EXCLUDE (write_seq) FROM id_table
QUALIFY row_no <= 100
