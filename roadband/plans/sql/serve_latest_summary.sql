-- uses: band_table
SELECT row_number() OVER (ORDER BY write_seq DESC)::INT AS row_no, predicted_risk, accident_uuid,
       replace(strftime(accident_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS accident_time_text,
       latitude, longitude, actual_severity
FROM band_table QUALIFY row_no <= 50
