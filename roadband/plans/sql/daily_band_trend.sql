-- uses: id_table
WITH daily AS (
    SELECT accident_time::DATE AS accident_day, predicted_risk, count(*) AS accidents
    FROM id_table WHERE accident_time IS NOT NULL GROUP BY 1, 2
)
SELECT *, accidents / sum(accidents) OVER (PARTITION BY accident_day) AS share_of_day,
       (SELECT coalesce(sum(accidents), 0)::BIGINT FROM daily e
        WHERE e.predicted_risk = d.predicted_risk AND d.accident_day - e.accident_day = 1) AS previous_day,
       (SELECT sum(accidents)::BIGINT FROM daily e
        WHERE e.predicted_risk = d.predicted_risk AND d.accident_day - e.accident_day BETWEEN 0 AND 6) AS last_7_days
FROM daily d
