-- uses: messages, current_model
SELECT model_version, true AS scaled, latitude, longitude FROM messages, current_model
