-- uses: current_candles
SELECT *
FROM (
    SELECT product_id, window_start, avg_spread AS spread, avg_price AS price, ind_vlty AS volatility
    FROM current_candles
) UNPIVOT (v FOR metric IN (spread, price, volatility))
