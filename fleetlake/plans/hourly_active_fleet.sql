-- Exact distinct vehicles and lines per hour across the city.
WITH rp AS (
    SELECT msg_offset, collected_at, v.p AS vehicle_id, v.a AS accessible, v.ta AS reported,
           v.py AS lat, v.px AS lon, cl AS line_id, c AS line_code, sl AS direction,
           lt0 AS origin, lt1 AS destination,
           coalesce(try_strptime(v.ta, '%Y-%m-%dT%H:%M:%SZ'),
                    try_strptime(v.ta, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(v.ta, '%Y-%m-%dT%H:%M:%S')) AS ts
    FROM (SELECT *, unnest(vs) AS v FROM position_snapshots)
)
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT line_id) AS lines
FROM rp WHERE ts IS NOT NULL GROUP BY date_trunc('hour', ts)
