WITH ranked AS (SELECT row_number() OVER (ORDER BY write_seq DESC)::INT AS row_no, * FROM band_table)
SELECT 'map' AS panel, row_no, predicted_risk, latitude, longitude, accident_time, actual_severity FROM ranked
WHERE row_no <= 50
UNION ALL BY NAME
SELECT 'preview' AS panel, row_no, predicted_risk, accident_time, actual_severity FROM ranked WHERE row_no <= 5
UNION ALL BY NAME
SELECT 'shares' AS panel, row_number() OVER (ORDER BY predicted_risk)::INT AS row_no, predicted_risk,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share
FROM band_table GROUP BY predicted_risk
