-- uses: csv_records
SELECT file_id, CASE WHEN missing = [] THEN 'published' ELSE 'quarantined' END AS status,
       count(*) FILTER (valid) AS messages, count(*) FILTER (NOT valid) AS rejected
FROM csv_files LEFT JOIN csv_records USING (file_id) GROUP BY 1, 2
