-- uses: message_tickers
WITH split AS (
    SELECT *, [ticker ->> 'price', ticker ->> 'volume_24_h', ticker ->> 'low_24_h',
               ticker ->> 'high_24_h', ticker ->> 'best_ask', ticker ->> 'best_bid',
               ticker ->> 'price_percent_chg_24_h'] AS texts,
           regexp_extract(
               sent,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?(Z|[+-]\d\d:\d\d)?$',
               ['clock', 'fraction', 'zone']) AS iso
    FROM message_tickers
    WHERE shape_error IS NULL
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    THEN try_cast(trim(t) AS DOUBLE) END FOR t IN texts] AS numbers,
           epoch_ms(try_cast(concat(iso.clock, left(iso.fraction, 4),
                                    coalesce(nullif(iso.zone, ''), 'Z')) AS TIMESTAMPTZ)) AS event_ms
    FROM split
)
SELECT origin, id, event_pos, ticker_pos, event_ms, tick_type, ticker ->> 'product_id' AS product_id,
       numbers[1] AS price, numbers[2] AS volume_24h, numbers[3] AS low_24h, numbers[4] AS high_24h,
       numbers[7] AS price_per_chg_24h, numbers[5] AS best_ask, numbers[6] AS best_bid,
       CASE WHEN sent IS NULL OR tick_type IS NULL OR list_count(texts) < 7
              OR json_type(ticker, '$.product_id') IS DISTINCT FROM 'VARCHAR' THEN 'missing_field'
            WHEN event_ms IS NULL THEN 'bad_timestamp'
            WHEN tick_type NOT IN ('snapshot', 'update') THEN 'bad_type'
            WHEN len([n FOR n IN numbers IF isfinite(n)]) < 7 THEN 'bad_number'
            WHEN list_min(numbers[1:6]) <= 0 THEN 'non_positive' END AS ticker_error
FROM typed
