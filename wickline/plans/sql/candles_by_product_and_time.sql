-- uses: current_candles
SELECT *
FROM current_candles
WHERE product_id = 'ZORVA-USD'
  AND window_start >= TIMESTAMP '2025-03-03 23:58:00'
  AND window_start < TIMESTAMP '2025-03-04 15:03:00'
