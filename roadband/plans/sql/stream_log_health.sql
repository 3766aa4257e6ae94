-- uses: messages
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages, count(*) FILTER (NOT storable) AS rejected,
       count(*) FILTER (storable AND NOT (isfinite(latitude) AND isfinite(longitude))) AS unscorable,
       count(*) FILTER (delay > 86400) AS late, count(*) FILTER (delay < 0) AS future_dated,
       max(delay) AS max_lag_seconds
FROM (SELECT *, CASE WHEN storable THEN (epoch_us(received_at) - epoch_us(accident_time)) / 1e6 END AS delay
    FROM messages)
GROUP BY 1
