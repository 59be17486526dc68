-- uses: minute_returns
WITH pairs AS (
    SELECT own.product_id, lag_minutes, own.log_return AS y, leader.log_return AS x
    FROM (SELECT *, unnest([0, 1, 2]) AS lag_minutes FROM minute_returns) own
    JOIN minute_returns leader ON leader.window_start = own.window_start - to_minutes(lag_minutes)
    WHERE leader.product_id = 'ZORVA-USD' AND own.product_id <> 'ZORVA-USD'
)
SELECT product_id, lag_minutes, count(*) AS pair_count,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM pairs
GROUP BY ALL
HAVING count(*) >= 10
