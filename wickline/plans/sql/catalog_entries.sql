-- uses: parsed_pages
WITH listed AS (
    SELECT page_id, fetched_at, unnest(products) AS entry, generate_subscripts(products, 1) AS number
    FROM (SELECT *, json_extract(body, '$.products[*]') AS products FROM parsed_pages)
)
SELECT page_id, (number - 1)::INT AS entry_pos, fetched_at,
       if(json_type(entry, '$.product_id') = 'VARCHAR', entry ->> 'product_id', NULL) AS product_id,
       if(json_type(entry, '$.quote_currency_id') = 'VARCHAR', entry ->> 'quote_currency_id', NULL)
           AS quote_currency_id,
       if(json_type(entry, '$.status') = 'VARCHAR', entry ->> 'status', NULL) AS status,
       if(json_type(entry, '$.is_disabled') = 'BOOLEAN', (entry ->> 'is_disabled') = 'true', NULL)
           AS is_disabled
FROM listed
WHERE json_type(entry) = 'OBJECT'
