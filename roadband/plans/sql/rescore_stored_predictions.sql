-- uses: newest_stored, stored_places AS places, scores
SELECT *, (SELECT count(*) FROM stored_rows s
           WHERE s.accident_uuid = r.accident_uuid AND s.predicted_risk <> r.predicted_risk)
              AS removed_rows
FROM (
    SELECT accident_uuid, n.predicted_risk AS old_risk, {band(p[1])} AS predicted_risk, coalesce(p[1], 0) AS risk_value,
           n.latitude, n.longitude
    FROM newest_stored n LEFT JOIN scores USING (latitude, longitude)
) r
