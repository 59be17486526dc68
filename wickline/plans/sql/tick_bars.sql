-- uses: valid_ticks
SELECT product_id, (number - 1) // 50 + 1 AS bar_no,
       min(event_ms) AS first_ms, max(event_ms) AS last_ms,
       arg_min(price, number) AS price_open, arg_max(price, number) AS price_close,
       max(price) AS price_high, min(price) AS price_low,
       avg(best_ask - best_bid) AS avg_spread, count(*) AS tick_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_ms, seq) AS number
    FROM valid_ticks
)
GROUP BY ALL
