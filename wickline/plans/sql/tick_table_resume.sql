-- uses: tick_table_load, committed_positions
SELECT loaded.*
FROM tick_table_load loaded
LEFT JOIN committed_positions saved
  ON saved.log_partition = loaded.log_partition AND consumer_group = 'tick-loader'
WHERE next_offset IS NULL OR log_offset >= next_offset
