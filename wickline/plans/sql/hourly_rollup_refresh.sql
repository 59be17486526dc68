-- uses: candle_upsert
SELECT product_id, date_trunc('hour', window_start) AS hour_start,
       arg_min(price_open, window_start) AS price_open,
       arg_max(price_close, window_start) AS price_close,
       max(price_high) AS price_high, min(price_low) AS price_low,
       avg(avg_price) AS avg_price, avg(avg_spread) AS avg_spread,
       count(*) AS candle_count, bool_or(action <> 'kept') AS was_refreshed
FROM candle_upsert
WHERE isfinite(coalesce(COLUMNS(* EXCLUDE (product_id, window_start, window_end, action)), 0))
  AND least(price_open, price_close, price_high, price_low, avg_price) > 0
GROUP BY ALL
