-- uses: scored_history
SELECT model_version, count(severity) AS test_rows, avg(loss) AS loss, avg(hit) AS accuracy,
       list_max(map_values(histogram(severity))) / nullif(count(severity), 0) AS majority_share
FROM model_bundles LEFT JOIN (SELECT * FROM scored_history WHERE usable AND held_out) USING (model_version)
GROUP BY 1
