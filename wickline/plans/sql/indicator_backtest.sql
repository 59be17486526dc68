-- uses: current_candles
WITH signals AS (
    SELECT *, CASE WHEN ind_vlty <= band_pct / 100 THEN true
                   WHEN ind_vlty >= 1 - band_pct / 100 THEN false END AS is_buy,
           lead({'time': window_start, 'price': price_open, 'cost': greatest(avg_spread, 0) / avg_price / 2})
               OVER (PARTITION BY band_pct, product_id ORDER BY window_start) AS fill
    FROM (SELECT *, unnest([10, 20, 30, 40]) AS band_pct FROM current_candles)
), orders AS (
    FROM signals
    WHERE is_buy IS NOT NULL AND fill IS NOT NULL
    QUALIFY is_buy <> lag(is_buy, 1, false) OVER (PARTITION BY band_pct, product_id ORDER BY window_start)
)
SELECT band_pct, product_id, fill.time AS entry_at, fill.price AS entry_price,
       sale.time AS exit_at, sale.price AS exit_price, sale.price / fill.price - 1 AS gross_return,
       gross_return - fill.cost - sale.cost AS net_return
FROM (SELECT *, lead(fill) OVER (PARTITION BY band_pct, product_id ORDER BY window_start) AS sale FROM orders)
WHERE is_buy
