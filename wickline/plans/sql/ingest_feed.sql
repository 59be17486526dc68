-- uses: checked_tickers, route_messages, active_usd_products
SELECT id AS message_id, * EXCLUDE (origin, id, ticker_error)
FROM checked_tickers
WHERE origin = 'feed'
  AND id IN (SELECT message_id FROM route_messages WHERE status = 'accepted')
  AND product_id IN (SELECT product_id FROM active_usd_products)
