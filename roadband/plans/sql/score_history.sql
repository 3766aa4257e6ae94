-- uses: scored_history
SELECT accident_id, start_lat, start_lng, p[1] AS p1, p[2] AS p2, p[3] AS p3, p[4] AS p4, predicted_severity,
       coalesce(p[1], 0) AS risk_value, {band(p[1])} AS predicted_risk
FROM scored_history WHERE is_current
