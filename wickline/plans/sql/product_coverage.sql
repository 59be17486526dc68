-- uses: logged_ticks, active_usd_products
SELECT product_id,
       CASE WHEN count(event_ms) = 0 THEN 'silent'
            WHEN count(fetched_at) = 0 THEN 'unsubscribed' ELSE 'ticking' END AS status,
       count(event_ms) AS tick_count, count(DISTINCT minute_ms) AS minute_count,
       count(DISTINCT minute_ms) / (SELECT greatest(count(DISTINCT minute_ms), 1) FROM logged_ticks)
           AS coverage,
       epoch_ms(max(event_ms)) AS last_tick_at
FROM logged_ticks
FULL JOIN active_usd_products USING (product_id)
GROUP BY product_id
