-- uses: stored_rows
SELECT row_number() OVER (ORDER BY predicted_risk, accident_uuid)::INT AS row_no, predicted_risk, accident_uuid,
       accident_time, latitude, longitude, actual_severity
FROM stored_rows QUALIFY row_no <= 50
