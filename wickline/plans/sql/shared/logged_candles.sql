-- uses: logged_ticks
SELECT grain_minutes, product_id,
       epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + width_ms) AS window_end,
       arg_min(price, tick_no) AS price_open, arg_max(price, tick_no) AS price_close,
       max(price) AS price_high, min(price) AS price_low, avg(price) AS avg_price,
       avg(volume_24h) AS avg_volume, avg(best_ask - best_bid) AS avg_spread,
       (avg(price) - min(low_24h)) / nullif(max(high_24h) - min(low_24h), 0) AS ind_vlty,
       max(high_24h) AS high_24h, min(low_24h) AS low_24h, count(*) AS tick_count,
       start_ms + width_ms <= closed_ms AS is_closed
FROM (
    SELECT *, grain_minutes * 60000 AS width_ms, event_ms // width_ms * width_ms AS start_ms
    FROM (SELECT *, unnest([1, 5, 15]) AS grain_minutes FROM logged_ticks)
)
GROUP BY ALL
