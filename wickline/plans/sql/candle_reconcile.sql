-- uses: current_candles, ohlcv_1m
WITH compared AS (
    SELECT product_id, window_start, kept.price_close AS stored_close,
           rebuilt.price_close AS rebuilt_close,
           10000 * (stored_close - rebuilt_close) / rebuilt_close AS diff_bps
    FROM current_candles kept
    FULL JOIN ohlcv_1m rebuilt USING (product_id, window_start)
)
SELECT product_id, window_start,
       CASE WHEN stored_close IS NULL THEN 'missing_in_store'
            WHEN rebuilt_close IS NULL THEN 'missing_in_archive'
            WHEN abs(diff_bps) > 10 THEN 'differs' ELSE 'agrees' END AS status,
       stored_close, rebuilt_close, diff_bps
FROM compared
WHERE window_start IN (SELECT window_start FROM current_candles)
  AND window_start IN (SELECT window_start FROM ohlcv_1m)
