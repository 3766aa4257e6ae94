WITH texts AS (
    SELECT file_id, try(decode(file_bytes)) AS utf8,
           coalesce(regexp_replace(utf8, '^\x{FEFF}', ''),
                    array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(file_bytes), '..')],
                        ''))
               AS text
    FROM accident_files
), split AS (
    SELECT file_id, CASE WHEN utf8 IS NULL THEN 'ISO-8859-1' ELSE 'UTF-8' END AS encoding,
           [[nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
             FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)]
            FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+')] AS lines
    FROM texts
)
SELECT file_id, encoding, coalesce(lines[1], []) AS header, lines[2:] AS records FROM split
