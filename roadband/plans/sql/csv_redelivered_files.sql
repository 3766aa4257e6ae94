SELECT file_id, file_name, octet_length(file_bytes) AS size, min(file_id) OVER same AS first_file_id,
       count(*) OVER same AS deliveries
FROM accident_files WHERE octet_length(file_bytes) > 0 WINDOW same AS (PARTITION BY file_bytes)
QUALIFY file_id > first_file_id
