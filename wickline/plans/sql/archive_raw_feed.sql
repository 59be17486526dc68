SELECT message_id, connection_id, make_timestamp(epoch_us(received_at)) AS received_at, raw_message,
       make_timestamp(epoch_us(received_at))::DATE AS ingest_date
FROM feed_messages
