-- uses: minute_returns
SELECT window_start, count(*) FILTER (log_return > 0) AS advancers,
       count(*) FILTER (log_return < 0) AS decliners, count(*) FILTER (log_return = 0) AS unchanged,
       avg(log_return) AS mean_return,
       100 * exp(sum(avg(log_return)) OVER (ORDER BY window_start)) AS index_level
FROM minute_returns
GROUP BY window_start
