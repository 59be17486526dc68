-- uses: current_candles, correlations
WITH RECURSIVE links AS (
    SELECT product_id, peer_id FROM correlations WHERE correlation >= 0.5
), reach(product_id, member_id) AS (
    SELECT DISTINCT product_id, product_id FROM current_candles
    UNION
    SELECT reach.product_id, links.peer_id FROM reach JOIN links ON links.product_id = reach.member_id
)
SELECT product_id, min(member_id) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_id = reach.product_id) AS link_count
FROM reach
GROUP BY product_id
