-- uses: logged_ticks
SELECT product_id, epoch_ms(event_ms) AS last_tick_at, epoch_ms(event_ms + 120000) AS stale_at,
       price AS last_price
FROM logged_ticks
QUALIFY event_ms + 120000 < closed_ms
    AND coalesce(lead(event_ms) OVER (PARTITION BY product_id ORDER BY tick_no) - event_ms > 120000, true)
