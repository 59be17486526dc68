-- uses: logged_ticks
SELECT product_id, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 300000) AS window_end,
       count(*) AS tick_count, avg(price) AS avg_price, avg(best_ask - best_bid) AS avg_spread,
       max(price) AS price_high, min(price) AS price_low, stddev_samp(price) AS price_stddev
FROM (SELECT *, minute_ms - 60000 * unnest(range(5)) AS start_ms FROM logged_ticks)
WHERE start_ms + 300000 <= closed_ms
GROUP BY ALL
