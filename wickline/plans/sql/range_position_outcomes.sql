-- uses: current_candles
WITH outcomes AS (
    SELECT horizon_minutes, least(greatest(floor(10 * now.ind_vlty), 0), 9)::INT AS band,
           10000 * ln(later.price_close / now.price_close) AS bps
    FROM (SELECT *, unnest([1, 5, 15]) AS horizon_minutes FROM current_candles) now
    JOIN current_candles later
      ON later.product_id = now.product_id
     AND later.window_start = now.window_start + to_minutes(horizon_minutes)
    WHERE now.ind_vlty IS NOT NULL
)
SELECT horizon_minutes, band, count(*) AS outcome_count, avg(bps) AS mean_bps,
       stddev_samp(bps) AS stddev_bps, count(*) FILTER (bps > 0) / count(*) AS up_share
FROM outcomes
GROUP BY ALL
