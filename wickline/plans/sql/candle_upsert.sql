-- uses: newest_candles, candle_insert_check
WITH changes AS (
    SELECT sent.* EXCLUDE (request_id, sent_at) REPLACE (
        checked.window_start AS window_start,
        make_timestamp(epoch_us(try_cast(window_end AS TIMESTAMPTZ))) AS window_end)
    FROM candle_inserts sent
    JOIN candle_insert_check checked ON checked.request_id = sent.request_id AND status = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY product_id, checked.window_start ORDER BY sent.request_id DESC) = 1
)
SELECT *, 'kept' AS action FROM newest_candles ANTI JOIN changes USING (product_id, window_start)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN newest_candles USING (product_id, window_start)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN newest_candles USING (product_id, window_start)
