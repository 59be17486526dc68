-- uses: valid_ticks
WITH standing AS (
    SELECT *, least(lead(event_ms) OVER (PARTITION BY product_id ORDER BY event_ms, seq),
                    event_ms + 60000) AS until_ms
    FROM valid_ticks
), pieces AS (
    SELECT *, least(until_ms, minute_ms + 60000) - greatest(event_ms, minute_ms) AS weight
    FROM (SELECT *, event_ms // 60000 * 60000 + unnest([0, 60000]) AS minute_ms FROM standing)
)
SELECT product_id, epoch_ms(minute_ms) AS window_start, sum(weight)::BIGINT AS covered_ms,
       sum(weight * price) / sum(weight) AS tw_price,
       sum(weight * (best_ask - best_bid)) / sum(weight) AS tw_spread
FROM pieces
WHERE weight > 0
GROUP BY ALL
