-- uses: latest_per_band
SELECT row_number() OVER (ORDER BY seq DESC)::INT AS row_no, seq, latitude, longitude, predicted_risk, accident_time,
       severity AS actual_severity
FROM latest_per_band QUALIFY row_no <= 50
