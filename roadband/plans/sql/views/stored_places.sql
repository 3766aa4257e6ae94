-- uses: current_model
SELECT model_version, true AS scaled, latitude, longitude FROM stored_predictions, current_model
