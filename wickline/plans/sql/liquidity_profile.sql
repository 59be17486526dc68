-- uses: valid_ticks
SELECT ['product_hour', 'product', 'hour', 'all'][1 + grouping(product_id, hour_of_day)] AS group_level,
       product_id, hour_of_day, count(*) AS tick_count, avg(spread_bps) AS avg_bps,
       median(spread_bps) AS median_bps, max(spread_bps) AS max_bps
FROM (SELECT *, hour(epoch_ms(event_ms))::INT AS hour_of_day FROM valid_ticks)
GROUP BY CUBE (product_id, hour_of_day)
HAVING count(*) > 0
