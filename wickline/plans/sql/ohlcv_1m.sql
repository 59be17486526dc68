-- uses: valid_ticks
SELECT product_id, epoch_ms(event_ms // 60000 * 60000) AS window_start,
       epoch_ms(event_ms // 60000 * 60000 + 60000) AS window_end,
       first(price ORDER BY event_ms, seq) AS price_open,
       last(price ORDER BY event_ms, seq) AS price_close,
       max(price) AS price_high, min(price) AS price_low, avg(price) AS avg_price,
       avg(volume_24h) AS avg_volume, avg(best_ask - best_bid) AS avg_spread,
       (avg(price) - min(low_24h)) / nullif(max(high_24h) - min(low_24h), 0) AS ind_vlty,
       max(high_24h) AS high_24h, min(low_24h) AS low_24h
FROM valid_ticks
GROUP BY ALL
