-- uses: current_candles
WITH gaps AS (
    SELECT *, epoch(lead(window_start) OVER (PARTITION BY product_id ORDER BY window_start)
                    - window_start) / 60 AS gap
    FROM current_candles
), aged AS (
    SELECT *, unnest(range(if(gap <= 60, ceil(gap)::INT, 1)))::INT AS age_minutes FROM gaps
)
SELECT product_id, window_start + to_minutes(age_minutes) AS window_start,
       if(age_minutes > 0, price_close, price_open) AS price_open, price_close,
       if(age_minutes > 0, price_close, price_high) AS price_high,
       if(age_minutes > 0, price_close, price_low) AS price_low,
       age_minutes > 0 AS is_filled, age_minutes
FROM aged
