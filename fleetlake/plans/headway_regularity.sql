-- Count, mean and spread of headways per line and hour.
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
region AS (
    SELECT * FROM kp
    WHERE ts IS NOT NULL AND lat BETWEEN -23.60 AND -23.50 AND lon BETWEEN -46.50 AND -46.40
),
prev AS (
    SELECT ts, vehicle_id, line_id, line_code, direction, lat, lon,
           lag(vehicle_id) OVER w AS prev_vehicle_id, lag(ts) OVER w AS prev_ts,
           lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
    FROM region
    WINDOW w AS (PARTITION BY line_id, line_code, direction ORDER BY ts, vehicle_id NULLS FIRST, lat, lon)
),
pairs AS (
    SELECT *, CAST(floor(epoch(ts)) - floor(epoch(prev_ts)) AS DOUBLE) AS headway_s
    FROM prev WHERE prev_vehicle_id IS NOT NULL AND vehicle_id <> prev_vehicle_id
)
SELECT line_id, line_code, direction, date_trunc('hour', ts) AS hour, count(*) AS headways,
       avg(headway_s) AS mean_s, stddev_samp(headway_s) AS stddev_s,
       CASE WHEN avg(headway_s) <> 0 THEN stddev_samp(headway_s) / avg(headway_s) END AS cv
FROM pairs GROUP BY line_id, line_code, direction, date_trunc('hour', ts)
