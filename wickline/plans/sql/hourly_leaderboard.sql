-- uses: candle_metrics
WITH means AS (
    SELECT metric, date_trunc('hour', window_start) AS hour_start, product_id, avg(v) AS metric_value
    FROM candle_metrics
    GROUP BY ALL
), ranked AS (
    SELECT metric, hour_start,
           (row_number() OVER (PARTITION BY metric, hour_start
                               ORDER BY metric_value DESC, product_id))::INT AS rank_no,
           product_id, metric_value
    FROM means
)
SELECT now.*, earlier.rank_no AS previous_rank
FROM ranked now
LEFT JOIN ranked earlier
  ON earlier.metric = now.metric
 AND earlier.product_id = now.product_id
 AND earlier.hour_start = now.hour_start - INTERVAL 1 HOUR
WHERE now.rank_no <= 5
