-- Feed messages and distinct dead letters, with the error of any that cannot be taken apart.
WITH texts AS (
    SELECT 'feed' AS origin, message_id AS id, raw_message FROM feed_messages
    UNION
    SELECT 'letters', letter_id, raw_message FROM dead_letters
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw_message) THEN raw_message::JSON END AS body FROM texts
)
SELECT *, (body ->> 'channel') IS NOT DISTINCT FROM 'ticker' AS is_ticker, CASE
    WHEN body IS NULL THEN 'malformed_json'
    WHEN json_type(body) <> 'OBJECT' THEN 'bad_shape'
    WHEN is_ticker AND (
        json_type(body, '$.events') <> 'ARRAY'
        OR len([t FOR t IN json_type(body, '$.events[*]') IF t <> 'OBJECT']) > 0
        OR len([t FOR t IN json_type(body, '$.events[*].tickers') IF t <> 'ARRAY']) > 0
        OR len([t FOR t IN json_type(body, '$.events[*].tickers[*]') IF t <> 'OBJECT']) > 0
    ) THEN 'bad_shape' END AS shape_error
FROM parsed
