-- The latest raw record per line and collection time.
WITH kept AS (
    SELECT * FROM position_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY cl, collected_at ORDER BY ingested_at DESC, msg_offset DESC) = 1
)
SELECT cl, collected_at, ingested_at, msg_offset FROM kept
