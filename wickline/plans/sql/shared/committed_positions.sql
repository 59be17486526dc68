SELECT consumer_group, log_partition,
       last(next_offset ORDER BY committed_at, next_offset) AS next_offset
FROM offset_commits
GROUP BY ALL
