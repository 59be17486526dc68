-- uses: committed_positions
WITH seen AS (
    SELECT *, next_offset IS NULL OR log_offset >= next_offset AS is_waiting,
           epoch_us(appended_at) AS appended
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
        FROM tick_log
    )
    LEFT JOIN committed_positions USING (consumer_group, log_partition)
)
SELECT consumer_group, log_partition, next_offset, count(*) FILTER (is_waiting) AS lag_records,
       make_timestamp(min(appended) FILTER (is_waiting)) AS oldest_waiting_at,
       coalesce((max(appended) - min(appended) FILTER (is_waiting)) / 1e6, 0) AS lag_seconds
FROM seen
GROUP BY ALL
