-- uses: id_table, band_table
SELECT predicted_risk, count(*) AS writes,
       (SELECT count(*) FROM band_table t WHERE t.predicted_risk = w.predicted_risk) AS band_keyed_rows,
       (SELECT count(*) FROM id_table t WHERE t.predicted_risk = w.predicted_risk) AS id_keyed_rows
FROM writes w GROUP BY 1
