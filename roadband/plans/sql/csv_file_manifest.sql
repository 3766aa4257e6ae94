-- uses: csv_records
SELECT file_id, encoding, coalesce(array_to_string(missing, ','), '') AS missing_columns, len(records) AS records,
       (SELECT count(*) FROM csv_records r WHERE r.file_id = f.file_id AND valid) AS valid_records
FROM csv_files f
