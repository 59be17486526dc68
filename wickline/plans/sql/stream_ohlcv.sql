-- uses: logged_candles
SELECT * EXCLUDE (grain_minutes, tick_count, is_closed)
FROM logged_candles
WHERE grain_minutes = 1 AND is_closed
