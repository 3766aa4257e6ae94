-- uses: csv_records, current_model
SELECT model_version, true AS scaled, latitude, longitude FROM csv_records, current_model
