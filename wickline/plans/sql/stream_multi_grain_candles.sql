-- uses: logged_candles
SELECT * EXCLUDE (is_closed) FROM logged_candles WHERE is_closed
