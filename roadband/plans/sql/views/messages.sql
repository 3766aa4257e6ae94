WITH objects AS (
    SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at, octet_length(payload) AS payload_size,
           TRY_CAST(try(decode(payload)) AS JSON) AS j
    FROM accident_messages
)
SELECT seq, received_at, payload_size,
       CASE WHEN json_type(j, 'id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN j ->> 'id' END AS accident_id,
       CASE WHEN json_type(j, 'timestamp') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN j ->> 'timestamp' END
           AS start_time_text,
       CASE WHEN json_type(j, 'latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> 'latitude')::DOUBLE END
           AS latitude,
       CASE WHEN json_type(j, 'longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j ->> 'longitude')::DOUBLE END
           AS longitude,
       CASE WHEN json_type(j, 'severity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> 'severity' AS INT) END
           AS severity,
       CASE WHEN json_type(j, 'event_time') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN j ->> 'event_time' END
           AS event_time_text,
       {time(start_time_text)} AS accident_time,
       {time(event_time_text)} AS event_time,
       accident_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND severity IS NOT NULL AS storable,
       {located(latitude, longitude)} AS located
FROM objects
