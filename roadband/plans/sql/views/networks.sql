SELECT model_version, lat_min, lng_min,
       CASE WHEN lat_max = lat_min THEN 1 ELSE lat_max - lat_min END AS lat_span,
       CASE WHEN lng_max = lng_min THEN 1 ELSE lng_max - lng_min END AS lng_span,
       lstm1_kernel::DOUBLE[] AS k1, lstm1_bias::DOUBLE[] AS b1,
       lstm2_kernel::DOUBLE[] AS k2, lstm2_bias::DOUBLE[] AS b2,
       dense_kernel::DOUBLE[] AS k3, dense_bias::DOUBLE[] AS b3,
       output_kernel::DOUBLE[] AS k4, output_bias::DOUBLE[] AS b4
FROM model_bundles
