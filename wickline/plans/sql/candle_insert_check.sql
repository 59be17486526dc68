WITH requests AS (
    SELECT DISTINCT * EXCLUDE (sent_at) FROM candle_inserts
), cells AS (
    SELECT *, list_position([
        'product_id', 'window_start', 'window_end', 'price_open', 'price_close', 'price_high',
        'price_low', 'avg_price', 'avg_volume', 'avg_spread', 'ind_vlty', 'high_24h', 'low_24h'
    ], field) AS place
    FROM (SELECT request_id, COLUMNS(* EXCLUDE (request_id))::VARCHAR FROM requests)
    UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (request_id))))
), faults AS (
    SELECT *, CASE
        WHEN content IS NULL THEN if(field = 'ind_vlty', NULL, 1)
        WHEN place IN (2, 3) AND (try_cast(content AS TIMESTAMPTZ) IS NULL OR NOT regexp_full_match(
            content, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)')) THEN 2
        WHEN place > 3 AND NOT isfinite(try_cast(content AS DOUBLE)) THEN 3 END AS rule_no
    FROM cells
), first_faults AS (
    SELECT *
    FROM faults
    WHERE rule_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rule_no, place) = 1
)
SELECT request_id,
       coalesce(['missing_field', 'bad_timestamp', 'bad_number'][rule_no], 'accepted') AS status,
       field AS bad_column,
       if(rule_no IS NULL, make_timestamp(epoch_us(try_cast(window_start AS TIMESTAMPTZ))), NULL)
           AS window_start
FROM requests
LEFT JOIN first_faults USING (request_id)
