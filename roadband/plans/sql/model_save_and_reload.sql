-- uses: scored_history
SELECT model_version, lat_min, lat_max, lng_min, lng_max,
       len(lstm1_kernel || lstm1_recurrent || lstm1_bias || lstm2_kernel || lstm2_recurrent || lstm2_bias
           || dense_kernel || dense_bias || output_kernel || output_bias) AS weight_count,
       coalesce(n, 0) AS scored_rows, mean_p1, mean_p2, mean_p3, mean_p4
FROM model_bundles LEFT JOIN (
    SELECT model_version, count(*) AS n, avg(p[1]) AS mean_p1, avg(p[2]) AS mean_p2, avg(p[3]) AS mean_p3,
           avg(p[4]) AS mean_p4
    FROM scored_history WHERE located GROUP BY 1
) USING (model_version)
