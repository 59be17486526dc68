-- uses: valid_ticks, complete_snapshots, catalog_entries, active_entries
WITH placed AS (
    SELECT seq, product_id, event_ms, fetched_at
    FROM valid_ticks
    ASOF LEFT JOIN complete_snapshots ON epoch_ms(event_ms) >= fetched_at
)
SELECT seq, product_id, event_ms, fetched_at AS snapshot_at,
       CASE WHEN fetched_at IS NULL THEN 'no_snapshot'
            WHEN is_listed THEN 'inactive' ELSE 'not_listed' END AS reason
FROM placed
ANTI JOIN active_entries USING (product_id, fetched_at)
LEFT JOIN (SELECT DISTINCT product_id, fetched_at, true AS is_listed FROM catalog_entries)
    USING (product_id, fetched_at)
