-- uses: scored_history
SELECT a::INT AS actual_severity, b::INT AS predicted_severity, count(severity) AS row_count,
       count(severity) / nullif(sum(count(severity)) OVER (PARTITION BY a), 0) AS share_of_actual,
       count(severity) / nullif(sum(count(severity)) OVER (PARTITION BY b), 0) AS share_of_predicted
FROM generate_series(1, 4) AS x(a) CROSS JOIN generate_series(1, 4) AS y(b)
LEFT JOIN (SELECT * FROM scored_history WHERE is_current AND usable AND held_out) h
       ON h.severity = a AND h.predicted_severity = b
GROUP BY a, b
