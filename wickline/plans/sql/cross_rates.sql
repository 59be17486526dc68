-- uses: valid_ticks
WITH leader AS (
    SELECT event_ms AS leader_ms, arg_max(price, seq) AS latest
    FROM valid_ticks
    WHERE product_id = 'ZORVA-USD'
    GROUP BY ALL
)
SELECT seq, product_id, event_ms, if(event_ms - leader_ms <= 60000, latest, NULL) AS leader_price,
       if(leader_price IS NULL, NULL, event_ms - leader_ms) AS age_ms,
       price / leader_price AS cross_rate
FROM valid_ticks
ASOF LEFT JOIN leader ON event_ms >= leader_ms
WHERE suffix(product_id, '-USD') AND product_id <> 'ZORVA-USD'
