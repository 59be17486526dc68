-- uses: stored_candles, newest_candles
WITH versions AS (
    SELECT * EXCLUDE (insert_id, inserted_at), count(*) AS copies, max(insert_id) AS newest_id
    FROM stored_candles
    GROUP BY ALL
), tallies AS (
    SELECT product_id, window_start, max(newest_id) AS insert_id,
           sum(copies)::BIGINT AS copy_count, count(*) > 1 AS had_conflict
    FROM versions
    GROUP BY ALL
)
SELECT * FROM newest_candles JOIN tallies USING (product_id, window_start)
