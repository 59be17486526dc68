-- uses: active_entries, complete_snapshots
SELECT DISTINCT product_id, fetched_at
FROM active_entries
WHERE fetched_at = (SELECT max(fetched_at) FROM complete_snapshots)
