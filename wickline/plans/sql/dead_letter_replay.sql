-- uses: checked_tickers
SELECT id AS letter_id, * EXCLUDE (origin, id, ticker_error),
       count(ticker_error) OVER (PARTITION BY id) = 0 AS whole_message
FROM checked_tickers
WHERE origin = 'letters'
QUALIFY ticker_error IS NULL
