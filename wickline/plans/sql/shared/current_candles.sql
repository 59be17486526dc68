-- uses: newest_candles
SELECT *
FROM newest_candles
WHERE isfinite(coalesce(COLUMNS(* EXCLUDE (product_id, window_start, window_end)), 0))
  AND least(price_open, price_close, price_high, price_low, avg_price) > 0
