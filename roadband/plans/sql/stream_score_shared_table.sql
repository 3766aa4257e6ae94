-- uses: message_places_per_release AS places, scores, writes
WITH turns AS (
    SELECT *, CASE WHEN 2 * row_number() OVER (ORDER BY seq) <= count(*) OVER () THEN 1 ELSE 4 END AS turn,
           (SELECT max(model_version) FROM model_bundles) AS model_version
    FROM messages
    UNION ALL
    SELECT *, 2, (SELECT min(model_version) FROM model_bundles) FROM messages
), every_write AS (
    SELECT accident_id, {band(p[1])} AS predicted_risk, turn, seq AS source_seq, coalesce(p[1], 0) AS risk_value,
           turns.latitude, turns.longitude, severity AS actual_severity
    FROM turns LEFT JOIN scores USING (model_version, latitude, longitude) WHERE storable
    UNION ALL
    SELECT accident_id, predicted_risk, 3, write_seq, risk_value, latitude, longitude, actual_severity FROM writes
)
SELECT layout, {uuid(accident_id)} AS accident_uuid, predicted_risk, turn, source_seq,
       CASE WHEN layout = 'id' THEN risk_value END AS risk_value, latitude, longitude, actual_severity
FROM every_write, (VALUES ('band'), ('id')) AS layouts(layout)
QUALIFY row_number() OVER (
    PARTITION BY layout, accident_id, CASE WHEN layout = 'band' THEN predicted_risk END
    ORDER BY turn DESC, source_seq DESC
) = 1
