-- uses: history, history_places AS places, scores
SELECT history.*, model_bundles.model_version, p, list_position(p, list_max(p)) AS predicted_severity,
       model_bundles.model_version = max(model_bundles.model_version) OVER () AS is_current,
       CASE WHEN usable THEN -ln(greatest(p[severity], 1e-7)) END AS loss, (predicted_severity = severity)::INT AS hit
FROM history CROSS JOIN model_bundles
LEFT JOIN scores ON scores.model_version = model_bundles.model_version AND latitude = start_lat
    AND longitude = start_lng
