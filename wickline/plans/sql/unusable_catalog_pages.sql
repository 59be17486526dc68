-- uses: parsed_pages
SELECT page_id, fetched_at, http_status, if(http_status = 200, 'unreadable', 'failed') AS problem
FROM parsed_pages
WHERE body IS NULL
