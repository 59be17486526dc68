-- uses: logged_ticks
SELECT epoch_ms(epoch_us(appended_at) // 60000000 * 60000) AS minute_start,
       count(*) AS record_count, count(event_ms) AS valid_count,
       count(DISTINCT product_id) AS product_count,
       avg(appended_ms - event_ms) AS avg_lag_ms, max(appended_ms - event_ms) AS max_lag_ms
FROM tick_log
LEFT JOIN logged_ticks USING (log_partition, log_offset)
GROUP BY ALL
