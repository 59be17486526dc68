-- uses: minute_returns
SELECT a.product_id, b.product_id AS peer_id,
       corr(a.log_return, b.log_return) AS correlation, count(*) AS shared_minutes
FROM minute_returns a
JOIN minute_returns b ON a.window_start = b.window_start AND a.product_id <> b.product_id
GROUP BY ALL
HAVING count(*) >= 20
   AND min(a.log_return) < max(a.log_return)
   AND min(b.log_return) < max(b.log_return)
