-- uses: parsed_pages, catalog_entries, active_entries
SELECT s.*,
       if(is_complete, (SELECT count(*) FROM catalog_entries WHERE fetched_at = s.fetched_at), NULL)
           AS entry_count,
       if(is_complete, (SELECT count(*) FROM active_entries WHERE fetched_at = s.fetched_at), NULL)
           AS active_count,
       if(is_complete, (SELECT count(DISTINCT product_id) FROM active_entries
                        WHERE fetched_at = s.fetched_at), NULL) AS distinct_active
FROM (
    SELECT fetched_at, count(*) AS page_count, count(body) = count(*) AS is_complete
    FROM parsed_pages
    GROUP BY fetched_at
) s
