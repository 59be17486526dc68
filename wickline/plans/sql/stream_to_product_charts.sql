-- uses: stream_ohlcv
SELECT request_name, product_id, time_bucket(to_minutes(minutes), window_start) AS bucket_start,
       arg_min(price_open, window_start) AS price_open,
       arg_max(price_close, window_start) AS price_close,
       max(price_high) AS price_high, min(price_low) AS price_low, avg(avg_price) AS avg_price,
       avg(avg_spread) AS avg_spread, avg(ind_vlty) AS avg_ind_vlty, count(*) AS candle_count
FROM (
    SELECT 'all' AS request_name, 5 AS minutes, * FROM stream_ohlcv
    UNION ALL
    SELECT 'selected', 1, * FROM stream_ohlcv
    WHERE product_id = 'ZORVA-USD'
      AND window_start >= '2025-03-09 23:57:00' AND window_start < '2025-03-10 01:03:00'
)
GROUP BY ALL
