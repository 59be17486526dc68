-- uses: catalog_entries, complete_snapshots
WITH timeline AS (
    SELECT fetched_at, row_number() OVER w AS number, lead(fetched_at) OVER w AS next_at
    FROM complete_snapshots
    WINDOW w AS (ORDER BY fetched_at)
), listed AS (
    SELECT product_id, quote_currency_id, status, coalesce(is_disabled, false) AS is_disabled, timeline.*
    FROM catalog_entries
    JOIN timeline USING (fetched_at)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, number ORDER BY page_id, entry_pos) = 1
), runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY product_id, quote_currency_id, status, is_disabled ORDER BY number) AS run
    FROM listed
)
SELECT product_id, min(fetched_at) AS valid_from, last(next_at ORDER BY number) AS valid_to,
       quote_currency_id, status, is_disabled
FROM runs
GROUP BY product_id, quote_currency_id, status, is_disabled, run
