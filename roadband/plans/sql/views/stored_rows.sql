SELECT * REPLACE (make_timestamp(epoch_us(accident_time)) AS accident_time,
                  make_timestamp(epoch_us(event_time)) AS event_time)
FROM stored_predictions
