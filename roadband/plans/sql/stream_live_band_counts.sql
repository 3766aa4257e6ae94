-- uses: band_table
SELECT predicted_risk, count(*) AS stored_rows, count(*) - count(s.actual_severity) AS new_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM stored_predictions s FULL JOIN band_table USING (predicted_risk, accident_uuid) GROUP BY 1
