-- uses: stored_candles
SELECT * EXCLUDE (insert_id, inserted_at)
FROM stored_candles
QUALIFY row_number() OVER (PARTITION BY product_id, window_start ORDER BY insert_id DESC) = 1
