-- Kept snapshots whose reported count differs from the listed vehicles.
WITH kept AS (
    SELECT * FROM position_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY cl, collected_at ORDER BY ingested_at DESC, msg_offset DESC) = 1
)
SELECT cl, collected_at, qv, CAST(coalesce(len(vs), 0) AS INTEGER) AS listed
FROM kept WHERE qv IS NULL OR qv <> coalesce(len(vs), 0)
