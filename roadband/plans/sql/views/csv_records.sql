-- uses: csv_files
WITH numbered AS (
    SELECT file_id, header, unnest(records) AS fields, generate_subscripts(records, 1) AS record_no
    FROM csv_files WHERE missing = []
)
SELECT file_id, record_no,
       fields[list_position(header, 'ID')] AS accident_id,
       fields[list_position(header, 'Start_Time')] AS start_time_text,
       fields[list_position(header, 'Start_Lat')] AS lat_text,
       fields[list_position(header, 'Start_Lng')] AS lng_text,
       fields[list_position(header, 'Severity')] AS severity_text,
       {number(lat_text)} AS latitude,
       {number(lng_text)} AS longitude,
       TRY_CAST(trunc({number(severity_text)}) AS INT) AS severity,
       latitude IS NOT NULL AND longitude IS NOT NULL AND severity IS NOT NULL AS valid
FROM numbered
