-- uses: valid_ticks
WITH sized AS (
    SELECT *, if(event_ms - lag(event_ms) OVER w <= 60000,
                 greatest(volume_24h - lag(volume_24h) OVER w, 0), 0) AS size
    FROM valid_ticks
    WINDOW w AS (PARTITION BY product_id ORDER BY event_ms, seq)
)
SELECT product_id, date_trunc('hour', epoch_ms(event_ms)) AS hour_start, count(*) AS tick_count,
       sum(size) AS traded_volume, sum(size * price) AS turnover,
       sum(size * price) / nullif(sum(size), 0) AS vwap
FROM sized
GROUP BY ALL
