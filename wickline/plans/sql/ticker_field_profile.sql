-- uses: message_tickers
WITH tickers AS (
    SELECT ticker FROM message_tickers WHERE origin = 'feed' AND json_type(ticker) = 'OBJECT'
)
SELECT field.key AS field_name,
       field.key IN ('product_id', 'price', 'volume_24_h', 'low_24_h', 'high_24_h',
                     'price_percent_chg_24_h', 'best_ask', 'best_bid') AS is_required,
       count(*) AS present_count, (SELECT count(*) FROM tickers) - count(*) AS absent_count,
       count(*) FILTER (field.type = 'NULL') AS null_count,
       count(*) FILTER (field.value::VARCHAR = '""') AS empty_count,
       count(*) FILTER (field.type NOT IN ('NULL', 'VARCHAR')) AS non_text_count
FROM tickers, json_each(ticker) field
GROUP BY field.key
