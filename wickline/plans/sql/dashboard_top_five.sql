-- uses: candle_metrics
SELECT metric,
       (row_number() OVER (PARTITION BY metric ORDER BY avg(v) DESC, product_id))::INT AS rank_no,
       product_id, avg(v) AS metric_value, count(v) AS candle_count
FROM candle_metrics
GROUP BY metric, product_id
QUALIFY rank_no <= 5
