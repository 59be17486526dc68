-- uses: valid_ticks
SELECT seq, product_id, epoch_ms(event_ms // 300000 * 300000) AS bucket_start, event_ms, price,
       row_number() OVER (bucket ORDER BY event_ms, seq) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY event_ms DESC, seq DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY price DESC, event_ms, seq) = 1 AS is_high,
       row_number() OVER (bucket ORDER BY price, event_ms, seq) = 1 AS is_low
FROM valid_ticks
WINDOW bucket AS (PARTITION BY product_id, event_ms // 300000)
QUALIFY is_first OR is_last OR is_high OR is_low
