-- uses: catalog_entries
SELECT product_id, fetched_at
FROM catalog_entries
WHERE product_id IS NOT NULL
  AND quote_currency_id = 'USD'
  AND status = 'online'
  AND is_disabled IS NOT TRUE
