-- uses: newest_stored
SELECT accident_uuid, count(*)::INT AS band_count, string_agg(s.predicted_risk, ',' ORDER BY s.predicted_risk) AS bands,
       n.predicted_risk AS newest_band, n.event_time AS newest_event_time
FROM stored_rows s JOIN newest_stored n USING (accident_uuid) GROUP BY ALL HAVING count(*) > 1
