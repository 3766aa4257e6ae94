SELECT * FROM model_bundles ORDER BY model_version DESC LIMIT 1
