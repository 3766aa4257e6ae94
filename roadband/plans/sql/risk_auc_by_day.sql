-- uses: outcomes
WITH days AS (
    SELECT strftime(accident_time, '%Y-%m-%d') AS accident_day, * FROM outcomes WHERE accident_time IS NOT NULL
    UNION ALL SELECT 'ALL', * FROM outcomes
), ranked AS (
    SELECT accident_day, outcome, rank() OVER (PARTITION BY accident_day ORDER BY risk_value)
               + (count(*) OVER (PARTITION BY accident_day, risk_value) - 1) / 2 AS mean_rank
    FROM days UNION ALL SELECT 'ALL', NULL, NULL
)
SELECT accident_day, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
       (sum(mean_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY 1
