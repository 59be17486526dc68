-- uses: logged_ticks
WITH delivered AS (
    SELECT *, if(appended_ms < epoch_ms(TIMESTAMP '2025-03-10'), 1, 2) AS read_in FROM logged_ticks
), assigned AS (
    SELECT *, if(minute_ms + 65000 <= max(if(read_in = 1, event_ms, NULL)) OVER (), 1, 2) AS run_no
    FROM delivered
)
SELECT product_id, epoch_ms(minute_ms) AS window_start, epoch_ms(minute_ms + 60000) AS window_end,
       arg_min(price, tick_no) AS price_open, arg_max(price, tick_no) AS price_close,
       max(price) AS price_high, min(price) AS price_low, avg(price) AS avg_price,
       avg(volume_24h) AS avg_volume, avg(best_ask - best_bid) AS avg_spread,
       (avg(price) - min(low_24h)) / nullif(max(high_24h) - min(low_24h), 0) AS ind_vlty,
       max(high_24h) AS high_24h, min(low_24h) AS low_24h, run_no
FROM assigned
WHERE read_in <= run_no AND minute_ms + 60000 <= closed_ms
GROUP BY ALL
