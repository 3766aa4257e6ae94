-- uses: csv_rows
WITH columns AS (
    SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_no,
           len(records) AS records
    FROM csv_rows
), fields AS (
    SELECT file_id, unnest(record) AS text, generate_subscripts(record, 1) AS column_no
    FROM (SELECT file_id, unnest(records) AS record FROM csv_rows)
)
SELECT file_id, column_no, column_name,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN count(text) = count_if(regexp_full_match(text, ' *[+-]?\d+ *')
                AND TRY_CAST(text AS BIGINT) IS NOT NULL)
                THEN 'integer'
            WHEN count(text) = count({number(text)}) THEN 'double'
            ELSE 'text' END AS inferred_type,
       count(text) AS filled_fields, records - count(text) AS null_fields
FROM columns LEFT JOIN fields USING (file_id, column_no)
GROUP BY file_id, column_no, column_name, records
