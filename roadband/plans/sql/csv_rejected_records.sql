-- uses: csv_records
SELECT file_id, record_no, accident_id,
       CASE WHEN latitude IS NULL THEN 'latitude' WHEN longitude IS NULL THEN 'longitude' ELSE 'severity' END AS reason,
       CASE WHEN latitude IS NULL THEN lat_text WHEN longitude IS NULL THEN lng_text ELSE severity_text END AS bad_text
FROM csv_records WHERE NOT valid
UNION ALL
SELECT file_id, 0, NULL, 'missing_column', NULL FROM csv_files WHERE missing <> []
