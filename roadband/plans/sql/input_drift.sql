-- uses: history, messages, current_model, networks
WITH binned AS (
    SELECT live, unnest(['latitude', 'longitude']) AS feature,
           least(greatest(floor(10 * unnest([(latitude - lat_min) / lat_span, (longitude - lng_min) / lng_span])), -1),
               10) AS bin_no
    FROM (SELECT false AS live, start_lat AS latitude, start_lng AS longitude FROM history WHERE located
          UNION ALL SELECT true, latitude, longitude FROM messages WHERE located),
         (SELECT * FROM networks SEMI JOIN current_model USING (model_version))
), counted AS (
    SELECT feature, bin_no::INT AS bin_no, count(*) FILTER (NOT live) AS history_rows,
           count(*) FILTER (live) AS message_rows
    FROM (VALUES ('latitude'), ('longitude')) AS f(feature) CROSS JOIN generate_series(-1, 10) AS b(bin_no)
    LEFT JOIN binned USING (feature, bin_no) GROUP BY 1, 2
), shares AS (
    SELECT *, (history_rows + 1) / (sum(history_rows) OVER w + 12) AS a,
           (message_rows + 1) / (sum(message_rows) OVER w + 12) AS b
    FROM counted WINDOW w AS (PARTITION BY feature)
)
SELECT feature, bin_no, history_rows, message_rows, (b - a) * ln(b / a) AS psi_term,
       sum((b - a) * ln(b / a)) OVER (PARTITION BY feature) AS psi
FROM shares
