-- uses: stored_candles
WITH firsts AS (
    SELECT date_trunc('hour', window_start) AS hour_start,
           (epoch_us(inserted_at) - epoch_us(window_end)) / 1e6 AS latency
    FROM stored_candles
    QUALIFY row_number() OVER (PARTITION BY product_id, window_start ORDER BY inserted_at, insert_id) = 1
)
SELECT hour_start, count(*) AS candle_count,
       list(latency ORDER BY latency)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(latency) AS max_seconds, count(*) FILTER (latency < 60) / count(*) AS share_under_60s
FROM firsts
GROUP BY hour_start
