-- uses: id_table
SELECT predicted_risk, count(*) AS accidents, count(*) / sum(count(*)) OVER () AS share FROM id_table GROUP BY 1
