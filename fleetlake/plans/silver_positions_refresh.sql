-- Clean fleet positions: latest copy per line and collection time.
WITH kept AS (
    SELECT * FROM position_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY cl, collected_at ORDER BY ingested_at DESC, msg_offset DESC) = 1
)
SELECT cl AS line_id, c AS line_code, lt0 AS origin, lt1 AS destination, sl AS direction,
       qv AS vehicle_count, vs AS vehicles, collected_at, ingested_at,
       concat_ws('-', CAST(cl AS VARCHAR), strftime(collected_at, '%Y-%m-%d %H:%M:%S.%f')) AS record_key,
       strftime(collected_at, '%Y-%m-%d') AS part_date, strftime(collected_at, '%H') AS part_hour
FROM kept
