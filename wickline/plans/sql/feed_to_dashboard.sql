-- uses: ingest_feed
WITH closed AS (
    SELECT product_id, avg(best_ask - best_bid) AS spread, avg(price) AS price,
           (avg(price) - min(low_24h)) / nullif(max(high_24h) - min(low_24h), 0) AS volatility
    FROM ingest_feed
    WHERE event_ms // 60000 * 60000 + 65000 <= (SELECT max(event_ms) FROM ingest_feed)
    GROUP BY product_id, event_ms // 60000
)
SELECT metric,
       (row_number() OVER (PARTITION BY metric ORDER BY avg(v) DESC, product_id))::INT AS rank_no,
       product_id, avg(v) AS metric_value, count(v) AS candle_count
FROM closed UNPIVOT (v FOR metric IN (spread, price, volatility))
GROUP BY metric, product_id
QUALIFY rank_no <= 5
