SELECT *, 20000 * (best_ask - best_bid) / (best_ask + best_bid) AS spread_bps
FROM tick_archive
WHERE product_id IS NOT NULL
  AND isfinite(price_per_chg_24h)
  AND isfinite(greatest(price, volume_24h, low_24h, high_24h, best_ask, best_bid))
  AND least(price, volume_24h, low_24h, high_24h, best_ask, best_bid) > 0
