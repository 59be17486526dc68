-- uses: current_candles
SELECT grain_minutes, product_id, time_bucket(to_minutes(grain_minutes), window_start) AS bucket_start,
       arg_min(price_open, window_start) AS price_open,
       arg_max(price_close, window_start) AS price_close,
       max(price_high) AS price_high, min(price_low) AS price_low, count(*) AS candle_count
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS grain_minutes FROM current_candles)
GROUP BY ALL
