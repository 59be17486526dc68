-- uses: logged_ticks
SELECT product_id, event_ms, price, best_ask, best_bid, best_ask - best_bid AS spread,
       (price - low_24h) / nullif(high_24h - low_24h, 0) AS ind_vlty,
       count(*) OVER (PARTITION BY product_id) AS tick_count
FROM logged_ticks
QUALIFY tick_no = max(tick_no) OVER (PARTITION BY product_id)
