-- uses: message_shapes, checked_tickers
WITH decisions AS (
    SELECT id, coalesce(any_value(shape_error),
                        any_value(ticker_error ORDER BY event_pos, ticker_pos)) AS error_code,
           count(ticker_pos) AS tickers
    FROM message_shapes
    LEFT JOIN checked_tickers USING (origin, id)
    WHERE origin = 'feed'
    GROUP BY id
)
SELECT id AS message_id,
       CASE WHEN error_code IS NOT NULL THEN 'rejected'
            WHEN tickers > 0 THEN 'accepted' ELSE 'ignored' END AS status,
       error_code, if(error_code IS NULL, tickers, 0)::INT AS tick_count
FROM decisions
