-- uses: history
SELECT coalesce(strftime(start_time, '%Y-%m'), 'unknown') AS start_month, count(*) AS total_rows,
       count(*) - count(accident_id) AS null_ids, count(*) FILTER (NOT located) AS bad_places,
       count(*) - count(*) FILTER (severity BETWEEN 1 AND 4) AS bad_severities, count(*) FILTER (usable) AS usable_rows,
       count(DISTINCT accident_id) AS distinct_ids,
       count(*) - count(DISTINCT (accident_id, start_time, start_lat, start_lng, severity, description))
           AS repeated_rows
FROM history GROUP BY 1
