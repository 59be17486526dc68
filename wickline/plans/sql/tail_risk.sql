-- uses: minute_returns
WITH tails AS (
    SELECT product_id, count(*) AS return_count,
           list(log_return ORDER BY log_return)[1:(count(*) + 19) // 20] AS worst
    FROM minute_returns
    GROUP BY product_id
    HAVING count(*) >= 20
)
SELECT product_id, return_count, -worst[-1] AS value_at_risk, -list_avg(worst) AS expected_shortfall,
       (row_number() OVER (ORDER BY list_avg(worst), product_id))::INT AS rank_no
FROM tails
