-- uses: networks
-- The probabilities p for every row of "places (model_version, scaled, latitude, longitude)" that has finite ones.
WITH inputs AS (
    SELECT row_number() OVER () AS place, model_version, scaled, latitude, longitude,
           CASE WHEN scaled THEN (latitude - lat_min) / lat_span ELSE latitude END AS x,
           CASE WHEN scaled THEN (longitude - lng_min) / lng_span ELSE longitude END AS y
    FROM (SELECT DISTINCT * FROM places
        WHERE isfinite(latitude) AND isfinite(longitude)) JOIN networks USING (model_version)
), units1 AS (
    SELECT model_version, u, k1[u] AS ix, k1[256 + u] AS iy, b1[u] AS ib, k1[128 + u] AS cx, k1[384 + u] AS cy,
           b1[128 + u] AS cb, k1[192 + u] AS ox, k1[448 + u] AS oy, b1[192 + u] AS ob
    FROM networks, generate_series(1, 64) AS t(u)
), units2 AS (
    SELECT model_version, u, [k2[r * 128 + u] FOR r IN range(64)] AS i, b2[u] AS ib,
           [k2[r * 128 + 64 + u] FOR r IN range(64)] AS c, b2[64 + u] AS cb,
           [k2[r * 128 + 96 + u] FOR r IN range(64)] AS o, b2[96 + u] AS ob
    FROM networks, generate_series(1, 32) AS t(u)
), units3 AS (
    SELECT model_version, u, [k3[r * 16 + u] FOR r IN range(32)] AS w, b3[u] AS b
    FROM networks, generate_series(1, 16) AS t(u)
), units4 AS (
    SELECT model_version, u, [k4[r * 4 + u] FOR r IN range(16)] AS w, b4[u] AS b
    FROM networks, generate_series(1, 4) AS t(u)
), layer1 AS (
    SELECT place, model_version,
           list(tanh(tanh(x * cx + y * cy + cb) / (1 + exp(-(x * ix + y * iy + ib))))
                / (1 + exp(-(x * ox + y * oy + ob))) ORDER BY u) AS h
    FROM inputs JOIN units1 USING (model_version) GROUP BY ALL
), layer2 AS (
    SELECT place, model_version,
           list(tanh(tanh(list_dot_product(h, c) + cb) / (1 + exp(-(list_dot_product(h, i) + ib))))
                / (1 + exp(-(list_dot_product(h, o) + ob))) ORDER BY u) AS h
    FROM layer1 JOIN units2 USING (model_version) GROUP BY ALL
), layer3 AS (
    SELECT place, model_version, list(greatest(list_dot_product(h, w) + b, 0) ORDER BY u) AS h
    FROM layer2 JOIN units3 USING (model_version) GROUP BY ALL
), layer4 AS (
    SELECT place, list(exp(list_dot_product(h, w) + b) ORDER BY u) AS odds
    FROM layer3 JOIN units4 USING (model_version) GROUP BY ALL
)
SELECT model_version, scaled, latitude, longitude, [one / list_sum(odds) FOR one IN odds] AS p
FROM inputs JOIN layer4 USING (place) WHERE isfinite(list_sum(odds))
