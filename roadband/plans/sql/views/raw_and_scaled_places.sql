-- uses: messages, current_model
SELECT model_version, unnest([true, false]) AS scaled, latitude, longitude FROM messages, current_model
