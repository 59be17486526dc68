WITH parsed AS (
    SELECT log_partition, log_offset, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM tick_log
), split AS (
    SELECT *, [body -> 'price', body -> 'volume_24h', body -> 'low_24h', body -> 'high_24h',
               body -> 'best_ask', body -> 'best_bid', body -> 'price_per_chg_24h'] AS fields
    FROM parsed
), typed AS (
    SELECT *, [CASE WHEN json_type(f) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(f::VARCHAR AS DOUBLE) END FOR f IN fields] AS numbers
    FROM split
), checked AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'undecodable'
        WHEN list_sort(list_distinct(json_keys(body))) <> [
            'best_ask', 'best_bid', 'high_24h', 'low_24h', 'price', 'price_per_chg_24h',
            'product_id', 'timestamp', 'type', 'volume_24h'] THEN 'wrong_keys'
        WHEN NOT regexp_full_match((body -> 'timestamp')::VARCHAR, '\d{1,13}')
          OR json_type(body, '$.type') <> 'VARCHAR'
          OR json_type(body, '$.product_id') <> 'VARCHAR'
          OR len([n FOR n IN numbers IF isfinite(n)]) < 7 THEN 'bad_value'
        WHEN list_min(numbers[1:6]) <= 0 THEN 'non_positive'
        ELSE 'valid' END AS status
    FROM typed
)
SELECT log_partition, log_offset, status, tick.* EXCLUDE (log_partition, log_offset)
FROM checked
LEFT JOIN (
    SELECT log_partition, log_offset, try_cast(body ->> 'timestamp' AS BIGINT) AS event_ms,
           body ->> 'type' AS tick_type, body ->> 'product_id' AS product_id,
           numbers[1] AS price, numbers[2] AS volume_24h, numbers[3] AS low_24h,
           numbers[4] AS high_24h, numbers[7] AS price_per_chg_24h,
           numbers[5] AS best_ask, numbers[6] AS best_bid
    FROM checked
    WHERE status = 'valid'
) tick USING (log_partition, log_offset)
