-- Raw fleet records as line snapshots with readable names, every row kept.
SELECT cl AS line_id, c AS line_code, lt0 AS origin, lt1 AS destination, sl AS direction,
       qv AS vehicle_count, vs AS vehicles, collected_at, ingested_at, msg_offset
FROM position_snapshots
