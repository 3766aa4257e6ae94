-- uses: latest_messages, current_model, message_places_per_release AS places, scores
SELECT o.model_version, {band(o.p[1])} AS old_band, {band(n.p[1])} AS new_band, count(*) AS accidents,
       avg(o.p[1]) AS mean_old_value, avg(n.p[1]) AS mean_new_value
FROM latest_messages JOIN scores o USING (latitude, longitude) JOIN scores n USING (latitude, longitude)
WHERE located AND n.model_version = (SELECT model_version FROM current_model) AND o.model_version < n.model_version
GROUP BY 1, 2, 3
