-- uses: valid_ticks
WITH framed AS (
    SELECT seq, product_id, event_ms, price, list({'at_ms': event_ms, 'price': price}) OVER (
        PARTITION BY product_id ORDER BY event_ms, seq
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW) AS around
    FROM valid_ticks
), near AS (
    SELECT *, [n.price FOR n IN around IF abs(n.at_ms - event_ms) <= 300000] AS prices FROM framed
)
SELECT seq, product_id, event_ms, price, list_median(prices) AS local_median,
       (price - local_median) / local_median AS deviation, len(prices)::INT AS neighbour_count
FROM near
WHERE len(prices) >= 4 AND abs(deviation) > 0.05
