-- uses: current_candles
SELECT * REPLACE (
    strftime(window_start, '%Y-%m-%dT%H:%M:%S+00:00') AS window_start,
    strftime(window_end, '%Y-%m-%dT%H:%M:%S+00:00') AS window_end)
FROM current_candles
