-- uses: outcomes
SELECT cut::INT AS threshold_percent, count(outcome) AS flagged, count(*) FILTER (outcome = 1) AS hits,
       hits / nullif(flagged, 0) AS precision_rate, hits / nullif(any_value(positives), 0) AS recall_rate
FROM generate_series(5, 95, 5) AS t(cut) CROSS JOIN (SELECT sum(outcome) AS positives FROM outcomes)
LEFT JOIN outcomes ON risk_value >= cut / 100 GROUP BY 1
