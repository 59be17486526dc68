-- uses: valid_ticks
WITH quotes AS (
    SELECT *, (best_ask + best_bid) / 2 AS mid FROM valid_ticks
), trades AS (
    SELECT product_id, event_ms, price, lag(mid) OVER w AS prior_mid, sign(price - prior_mid) AS side
    FROM quotes
    WINDOW w AS (PARTITION BY product_id ORDER BY event_ms, seq)
    QUALIFY tick_type = 'update' AND event_ms - lag(event_ms) OVER w <= 60000
), later AS (
    SELECT product_id, event_ms, arg_max(mid, seq) AS mid FROM quotes GROUP BY ALL
)
SELECT trades.product_id, epoch_ms(trades.event_ms)::DATE AS trade_date, count(*) AS trade_count,
       count(*) FILTER (side = 1) AS buy_count, count(*) FILTER (side = -1) AS sell_count,
       avg(20000.0 * side * (price - prior_mid) / prior_mid) AS effective_bps,
       avg(20000.0 * side * (later.mid - prior_mid) / prior_mid) AS impact_bps
FROM trades
ASOF JOIN later ON later.product_id = trades.product_id AND trades.event_ms + 60000 >= later.event_ms
GROUP BY ALL
