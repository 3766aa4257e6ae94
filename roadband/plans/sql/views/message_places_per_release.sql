-- uses: messages
SELECT model_version, true AS scaled, latitude, longitude FROM messages, model_bundles
