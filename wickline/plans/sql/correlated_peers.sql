-- uses: correlations
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY correlation DESC, peer_id))::INT AS rank_no,
       peer_id, correlation, shared_minutes
FROM correlations
QUALIFY rank_no <= 5
