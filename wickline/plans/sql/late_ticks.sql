-- uses: logged_ticks
SELECT log_partition, log_offset, product_id, event_ms, epoch_ms(minute_ms) AS window_start,
       clock_ms, clock_ms - minute_ms - 65000 AS missed_by_ms
FROM logged_ticks
WHERE clock_ms >= minute_ms + 65000
