-- uses: valid_ticks
WITH steps AS (
    SELECT *, abs(price - lag(price, 1, price) OVER (
        PARTITION BY product_id, event_ms // 60000 ORDER BY event_ms, seq)) AS step
    FROM valid_ticks
), paths AS (
    SELECT product_id, epoch_ms(event_ms // 60000 * 60000) AS window_start,
           list(price ORDER BY event_ms, seq) AS prices, sum(step) AS path_length
    FROM steps
    GROUP BY ALL
)
SELECT *, abs(prices[-1] - prices[1]) / nullif(path_length, 0) AS efficiency FROM paths
