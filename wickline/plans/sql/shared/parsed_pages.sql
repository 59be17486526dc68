-- The body is null for a page that failed or is not one JSON object.
SELECT page_id, fetched_at, http_status, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body
FROM (
    SELECT page_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, http_status,
           CASE WHEN http_status = 200 AND json_valid(payload) THEN payload::JSON END AS body
    FROM catalog_pages
)
