-- uses: history
WITH RECURSIVE points AS (
    SELECT DISTINCT accident_id, epoch_us(start_time) AS micros, start_lat, start_lng
    FROM history WHERE located AND accident_id IS NOT NULL AND start_time IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.accident_id, b.accident_id AS other
    FROM points a JOIN points b ON b.micros BETWEEN a.micros - 600000000 AND a.micros + 600000000
    WHERE a.accident_id <> b.accident_id AND {metres(a.start_lat, a.start_lng, b.start_lat, b.start_lng)} <= 200
), reached AS (
    SELECT * FROM links UNION SELECT r.accident_id, l.other FROM reached r JOIN links l ON l.accident_id = r.other
)
SELECT accident_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
