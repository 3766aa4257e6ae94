-- uses: record_places AS places, scores
WITH sent AS (
    SELECT accident_id, {band(p[1])} AS band, row_number() OVER (ORDER BY file_id, record_no) - 1 AS place,
           greatest(100, (count(*) OVER () + 3) // 4) AS later_limit
    FROM csv_records LEFT JOIN scores USING (latitude, longitude) WHERE valid
), batched AS (
    SELECT *, CASE WHEN place < 200 THEN place // 100 + 1 ELSE (place - 200) // later_limit + 3 END AS batch_no,
           accident_id IS NOT NULL AND row_number() OVER (PARTITION BY band, accident_id ORDER BY place) = 1 AS is_new
    FROM sent
)
SELECT batch_no, count(*) AS messages, count(*) - count(accident_id) AS rejected,
       first(accident_id ORDER BY place) AS first_id, last(accident_id ORDER BY place) AS last_id,
       (sum(count_if(is_new)) OVER (ORDER BY batch_no))::BIGINT AS stored_rows
FROM batched GROUP BY batch_no
