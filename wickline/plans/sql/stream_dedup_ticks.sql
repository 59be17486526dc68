-- uses: decode_tick_log
SELECT DISTINCT * EXCLUDE (log_partition, log_offset, status)
FROM decode_tick_log
WHERE status = 'valid'
