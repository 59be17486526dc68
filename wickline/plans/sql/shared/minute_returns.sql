-- uses: current_candles
SELECT now.product_id, now.window_start, ln(now.price_close / earlier.price_close) AS log_return
FROM current_candles now
JOIN current_candles earlier
  ON earlier.product_id = now.product_id
 AND earlier.window_start = now.window_start - INTERVAL 1 MINUTE
