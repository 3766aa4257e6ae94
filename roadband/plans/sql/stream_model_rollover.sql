-- uses: message_places_per_release AS places, scores
SELECT seq, accident_id, model_version, coalesce(p[1], 0) AS risk_value, {band(p[1])} AS predicted_risk
FROM (SELECT *, (SELECT max(model_version) FROM model_bundles WHERE epoch_us(released_at) <= epoch_us(received_at))
    AS model_version
      FROM messages WHERE storable)
LEFT JOIN scores USING (model_version, latitude, longitude)
