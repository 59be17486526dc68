-- uses: logged_ticks, stream_candle_revisions
WITH tallies AS (
    SELECT product_id, epoch_ms(minute_ms) AS window_start,
           count(*) FILTER (is_late) AS late_count, count(*) FILTER (NOT is_late) AS on_time_count,
           arg_max(price, tick_no) FILTER (NOT is_late) AS on_time_close
    FROM (SELECT *, coalesce(clock_ms >= minute_ms + 65000, false) AS is_late FROM logged_ticks)
    GROUP BY ALL
)
SELECT * EXCLUDE (tick_count)
FROM stream_candle_revisions
JOIN tallies USING (product_id, window_start)
WHERE late_count > 0
