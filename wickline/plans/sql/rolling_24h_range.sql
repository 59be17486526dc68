-- uses: current_candles
SELECT product_id, window_start, count(*) OVER w AS candle_count,
       max(price_high) OVER w AS rolling_high, min(price_low) OVER w AS rolling_low,
       (avg_price - rolling_low) / nullif(rolling_high - rolling_low, 0) AS range_position,
       rolling_high > high_24h OR rolling_low < low_24h AS exceeds_feed
FROM current_candles
WINDOW w AS (PARTITION BY product_id ORDER BY epoch_us(window_start) RANGE 86399999999 PRECEDING)
