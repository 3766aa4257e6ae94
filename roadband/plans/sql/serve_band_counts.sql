SELECT '{' || coalesce(string_agg(to_json(predicted_risk) || ':' || n, ',' ORDER BY predicted_risk), '') || '}'
           AS stats_json,
       coalesce(sum(n), 0)::BIGINT AS total_rows
FROM (SELECT predicted_risk, count(*) AS n FROM stored_predictions GROUP BY 1)
