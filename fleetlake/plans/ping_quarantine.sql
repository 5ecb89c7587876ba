-- Every raw ping with the first reason it is unusable.
WITH rp AS (
    SELECT msg_offset, collected_at, v.p AS vehicle_id, v.a AS accessible, v.ta AS reported,
           v.py AS lat, v.px AS lon, cl AS line_id, c AS line_code, sl AS direction,
           lt0 AS origin, lt1 AS destination,
           coalesce(try_strptime(v.ta, '%Y-%m-%dT%H:%M:%SZ'),
                    try_strptime(v.ta, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(v.ta, '%Y-%m-%dT%H:%M:%S')) AS ts
    FROM (SELECT *, unnest(vs) AS v FROM position_snapshots)
)
SELECT msg_offset, vehicle_id, reported AS ta, collected_at,
       CASE WHEN vehicle_id IS NULL OR trim(vehicle_id) = '' THEN 'no_vehicle'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
            WHEN lat = 0.0 AND lon = 0.0 THEN 'zero_position'
            WHEN (epoch_us(ts) - epoch_us(collected_at)) / 1e6 > 60 THEN 'future' END AS reason
FROM rp
