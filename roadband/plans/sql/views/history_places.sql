SELECT model_version, true AS scaled, start_lat AS latitude, start_lng AS longitude FROM accident_history, model_bundles
