-- uses: message_shapes
WITH seen AS (
    SELECT connection_id, try_cast(body ->> 'sequence_num' AS BIGINT) AS number,
           make_timestamp(epoch_us(min(received_at))) AS resumed_at
    FROM feed_messages
    JOIN message_shapes ON origin = 'feed' AND id = message_id
    WHERE regexp_full_match((body -> 'sequence_num')::VARCHAR, '\d{1,18}')
    GROUP BY ALL
)
SELECT connection_id, lag(number) OVER (PARTITION BY connection_id ORDER BY number) + 1 AS first_missing,
       number - 1 AS last_missing, number - first_missing AS missing_count, resumed_at
FROM seen
QUALIFY missing_count > 0
