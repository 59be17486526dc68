-- uses: current_candles
WITH peaks AS (
    SELECT product_id, window_start::DATE AS candle_date, window_start, price_close,
           max(price_close) OVER (PARTITION BY product_id, candle_date ORDER BY window_start) AS peak
    FROM current_candles
)
SELECT product_id, candle_date, (peak - price_close) / peak AS max_drawdown,
       min(window_start) OVER (PARTITION BY product_id, candle_date, peak) AS peak_at,
       window_start AS trough_at
FROM peaks
QUALIFY row_number() OVER (
    PARTITION BY product_id, candle_date ORDER BY (peak - price_close) / peak DESC, window_start) = 1
