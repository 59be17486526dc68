-- uses: valid_ticks
SELECT product_id, epoch_ms(event_ms)::DATE AS tick_date, count(*) AS tick_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (is_valid AND best_bid > best_ask) AS crossed_count,
       count(*) FILTER (is_valid AND best_bid = best_ask) AS locked_count,
       count(*) FILTER (is_valid AND low_24h > high_24h) AS inverted_range_count,
       count(*) FILTER (is_valid AND (price < low_24h OR price > high_24h)) AS outside_range_count,
       count(*) FILTER (is_valid) - count(DISTINCT (
           event_ms, tick_type, price, volume_24h, low_24h, high_24h, price_per_chg_24h,
           best_ask, best_bid)) FILTER (is_valid) AS repeat_count
FROM (SELECT *, seq IN (SELECT seq FROM valid_ticks) AS is_valid FROM tick_archive)
GROUP BY ALL
