-- uses: valid_ticks
WITH clocked AS (
    SELECT product_id, event_ms // 60000 * 60000 + 60000 AS end_ms,
           max(event_ms) OVER (ORDER BY epoch_us(arrived_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
    FROM valid_ticks
    WHERE arrived_at IS NOT NULL
)
SELECT delay_seconds, count(end_ms) AS late_count,
       count(end_ms) / (SELECT nullif(count(*), 0) FROM clocked) AS late_share,
       count(DISTINCT (product_id, end_ms)) FILTER (end_ms IS NOT NULL) AS candles_affected
FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 300]) AS delay_seconds)
LEFT JOIN clocked ON clock_ms - end_ms >= 1000 * delay_seconds
GROUP BY delay_seconds
