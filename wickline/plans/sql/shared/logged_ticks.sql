-- uses: decode_tick_log
SELECT decoded.*, epoch_us(appended_at) // 1000 AS appended_ms,
       event_ms // 60000 * 60000 AS minute_ms,
       row_number() OVER (ORDER BY event_ms, log_offset, log_partition) AS tick_no,
       max(event_ms) OVER () - 5000 AS closed_ms,
       max(event_ms) OVER (PARTITION BY log_partition ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
FROM decode_tick_log decoded
JOIN tick_log USING (log_partition, log_offset)
WHERE status = 'valid'
