-- uses: decode_tick_log
SELECT log_partition, log_offset, product_id, epoch_ms(event_ms // 1000 * 1000) AS tick_time,
       price, low_24h, high_24h, price_per_chg_24h, volume_24h, best_ask, best_bid,
       printf('%.8f', best_ask - best_bid)::DOUBLE AS spread,
       (high_24h - low_24h) / low_24h AS day_vlty,
       (price - low_24h) / nullif(high_24h - low_24h, 0) AS ind_vlty
FROM decode_tick_log
WHERE status = 'valid'
