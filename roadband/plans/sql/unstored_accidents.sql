-- uses: messages
SELECT * FROM (
    SELECT accident_id, {uuid(accident_id)} AS accident_uuid, count(*) AS messages, min(seq) AS first_seq,
           max(seq) AS last_seq
    FROM messages WHERE storable GROUP BY 1
) ANTI JOIN prediction_writes USING (accident_id) ANTI JOIN stored_predictions USING (accident_uuid)
