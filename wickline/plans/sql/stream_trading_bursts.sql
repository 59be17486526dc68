-- uses: logged_ticks
WITH gaps AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY product_id ORDER BY tick_no) AS gap_ms
    FROM logged_ticks
), bursts AS (
    SELECT *, count(if(gap_ms > 30000, 1, NULL)) OVER (PARTITION BY product_id ORDER BY tick_no) AS burst
    FROM gaps
)
SELECT product_id, epoch_ms(min(event_ms)) AS first_tick_at, epoch_ms(max(event_ms)) AS last_tick_at,
       count(*) AS tick_count, arg_min(price, tick_no) AS price_open,
       arg_max(price, tick_no) AS price_close
FROM bursts
GROUP BY product_id, burst
HAVING max(event_ms) + 30000 <= max(closed_ms)
