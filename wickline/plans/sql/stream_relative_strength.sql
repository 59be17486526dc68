-- uses: stream_ohlcv
WITH moves AS (
    SELECT product_id, window_start, 10000 * (price_close - price_open) / price_open AS move_bps
    FROM stream_ohlcv
)
SELECT own.*, leader.move_bps AS leader_bps, own.move_bps - leader.move_bps AS excess_bps
FROM moves own
LEFT JOIN moves leader ON leader.window_start = own.window_start AND leader.product_id = 'ZORVA-USD'
WHERE own.product_id <> 'ZORVA-USD'
