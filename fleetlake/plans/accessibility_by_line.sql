-- Accessible share and distinct vehicles per line direction.
WITH kept AS (
    SELECT * FROM position_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY cl, collected_at ORDER BY ingested_at DESC, msg_offset DESC) = 1
),
kp AS (
    SELECT msg_offset, collected_at, v.p AS vehicle_id, v.a AS accessible, v.ta AS reported,
           v.py AS lat, v.px AS lon, cl AS line_id, c AS line_code, sl AS direction,
           lt0 AS origin, lt1 AS destination,
           coalesce(try_strptime(v.ta, '%Y-%m-%dT%H:%M:%SZ'),
                    try_strptime(v.ta, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(v.ta, '%Y-%m-%dT%H:%M:%S')) AS ts
    FROM (SELECT *, unnest(vs) AS v FROM kept)
)
SELECT line_id, direction, count(*) AS pings, count(*) FILTER (WHERE accessible) AS accessible_pings,
       100.0 * count(*) FILTER (WHERE accessible) / count(*) AS pct_accessible,
       count(DISTINCT vehicle_id) AS vehicles
FROM kp WHERE ts IS NOT NULL GROUP BY line_id, direction
