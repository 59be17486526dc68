-- uses: current_candles
SELECT product_id, window_start, price_close,
       if(count(*) OVER w = 20, avg(price_close) OVER w, NULL) AS moving_avg,
       moving_avg + 2 * stddev_pop(price_close) OVER w AS upper_band,
       moving_avg - 2 * stddev_pop(price_close) OVER w AS lower_band
FROM current_candles
WINDOW w AS (PARTITION BY product_id ORDER BY window_start ROWS 19 PRECEDING)
