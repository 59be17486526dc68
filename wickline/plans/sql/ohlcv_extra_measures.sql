-- uses: valid_ticks
SELECT product_id, epoch_ms(event_ms // 60000 * 60000) AS window_start,
       count(*) AS tick_count, sum(volume_24h) AS total_volume,
       (last(price ORDER BY event_ms, seq) - min(low_24h)) / nullif(max(high_24h) - min(low_24h), 0)
           AS close_position
FROM valid_ticks
GROUP BY ALL
