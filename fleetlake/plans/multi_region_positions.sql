-- Valid positions inside each of several named regions.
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
),
regions(region, lat_min, lat_max, lon_min, lon_max) AS (
    VALUES ('east', -23.60, -23.50, -46.50, -46.40), ('centre', -23.58, -23.52, -46.66, -46.60),
           ('south', -23.75, -23.62, -46.75, -46.55), ('wide', -23.65, -23.45, -46.55, -46.35)
)
SELECT r.region, p.ts, p.vehicle_id, p.lat, p.lon, p.line_id
FROM kp p JOIN regions r
  ON p.lat BETWEEN r.lat_min AND r.lat_max AND p.lon BETWEEN r.lon_min AND r.lon_max
WHERE p.ts IS NOT NULL
