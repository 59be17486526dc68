-- uses: logged_candles
SELECT * EXCLUDE (grain_minutes, is_closed) FROM logged_candles WHERE grain_minutes = 1
