-- uses: current_candles, minute_returns
SELECT product_id, date_trunc('hour', window_start) AS hour_start, count(*) AS candle_count,
       count(log_return) AS return_count, sqrt(sum(log_return * log_return)) AS realized_vol,
       sqrt(sum(pow(ln(price_high / price_low), 2) / (4 * ln(2)))) AS range_vol
FROM current_candles
LEFT JOIN minute_returns USING (product_id, window_start)
GROUP BY ALL
