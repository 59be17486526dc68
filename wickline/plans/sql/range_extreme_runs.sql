-- uses: current_candles
WITH sided AS (
    SELECT *, CASE WHEN ind_vlty >= 0.9 THEN 'high' WHEN ind_vlty <= 0.1 THEN 'low' END AS side
    FROM current_candles
), runs AS (
    SELECT *, window_start - to_minutes(
        row_number() OVER (PARTITION BY product_id, side ORDER BY window_start)) AS run
    FROM sided
    WHERE side IS NOT NULL
)
SELECT product_id, min(window_start) AS run_start, max(window_start) AS last_start, side,
       count(*) AS candle_count, if(side = 'high', max(ind_vlty), min(ind_vlty)) AS extreme_position
FROM runs
GROUP BY product_id, side, run
HAVING count(*) >= 3
