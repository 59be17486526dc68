-- uses: message_shapes
WITH listed AS (
    SELECT *, json_extract(body, '$.events[*]') AS all_events FROM message_shapes WHERE is_ticker
), by_event AS (
    SELECT origin, id, shape_error, body ->> 'timestamp' AS sent,
           unnest(all_events) AS event, generate_subscripts(all_events, 1) - 1 AS event_pos
    FROM listed
)
SELECT origin, id, shape_error, sent, event ->> 'type' AS tick_type, event_pos::INT AS event_pos,
       unnest(tickers) AS ticker, (generate_subscripts(tickers, 1) - 1)::INT AS ticker_pos
FROM (SELECT *, json_extract(event, '$.tickers[*]') AS tickers FROM by_event)
