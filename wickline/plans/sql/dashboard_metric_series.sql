-- uses: current_candles
SELECT grain_minutes, product_id, time_bucket(to_minutes(grain_minutes), window_start) AS bucket_start,
       avg(avg_price) AS avg_price, avg(avg_spread) AS avg_spread, avg(ind_vlty) AS avg_ind_vlty,
       count(*) AS candle_count
FROM (SELECT *, unnest([1, 60, 1440]) AS grain_minutes FROM current_candles)
GROUP BY ALL
