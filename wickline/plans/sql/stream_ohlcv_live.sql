-- uses: logged_ticks
WITH span AS (
    SELECT epoch_us(max(appended_at)) // 1000 AS last_ms,
           least(epoch_us(min(appended_at)) // 1000 + 60000, last_ms) AS joined_ms
    FROM tick_log
), starts AS (
    SELECT joined_ms + (last_ms - joined_ms) * unnest([0, 1, 2]) // 3 AS start_ms FROM span
), delivered AS (
    SELECT *, (SELECT count(*) FROM starts WHERE start_ms <= appended_ms) AS delivery
    FROM logged_ticks
), clocks AS (
    SELECT delivery, max(max(event_ms)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
    FROM delivered
    WHERE delivery > 0
    GROUP BY delivery
), counted AS (
    SELECT * FROM delivered JOIN clocks USING (delivery) WHERE minute_ms + 65000 > coalesce(seen_ms, 0)
)
SELECT product_id, epoch_ms(minute_ms) AS window_start, epoch_ms(minute_ms + 60000) AS window_end,
       arg_min(price, tick_no) AS price_open, arg_max(price, tick_no) AS price_close,
       max(price) AS price_high, min(price) AS price_low, avg(price) AS avg_price,
       avg(volume_24h) AS avg_volume, avg(best_ask - best_bid) AS avg_spread,
       (avg(price) - min(low_24h)) / nullif(max(high_24h) - min(low_24h), 0) AS ind_vlty,
       max(high_24h) AS high_24h, min(low_24h) AS low_24h
FROM counted
WHERE minute_ms + 65000 <= (SELECT max(event_ms) FROM counted)
GROUP BY ALL
