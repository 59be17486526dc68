-- uses: valid_ticks
SELECT product_id, tick_date, price, count(*) AS level_ticks,
       (sum(count(*)) OVER (PARTITION BY product_id, tick_date))::BIGINT AS tick_count
FROM (SELECT *, epoch_ms(event_ms)::DATE AS tick_date FROM valid_ticks)
GROUP BY product_id, tick_date, price
QUALIFY tick_count >= 50 AND 50 * level_ticks >= tick_count
