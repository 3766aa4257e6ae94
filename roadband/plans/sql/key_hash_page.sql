-- uses: id_table
SELECT row_number() OVER (ORDER BY md5(accident_id), accident_id)::INT AS row_no, md5(accident_id) AS key_hash,
       * EXCLUDE (write_seq)
FROM id_table WHERE md5(accident_id) > '8' || repeat('0', 31) QUALIFY row_no <= 100
