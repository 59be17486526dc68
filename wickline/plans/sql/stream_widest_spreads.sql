-- uses: logged_candles
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY spread_bps DESC, product_id))::INT
           AS rank_no,
       product_id, avg_spread, spread_bps, tick_count
FROM (SELECT *, 10000 * avg_spread / avg_price AS spread_bps FROM logged_candles)
WHERE grain_minutes = 1 AND is_closed
QUALIFY rank_no <= 5
