-- Hourly speed profile of each line direction inside the region.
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
linked AS (
    SELECT ts, vehicle_id, line_id, line_code, direction, lat, lon,
           lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
    FROM region
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, lat, lon, line_id NULLS FIRST,
                 line_code NULLS FIRST, direction NULLS FIRST)
),
segs AS (
    SELECT ts, vehicle_id, line_id, line_code, direction, prev_ts,
           2 * 6371000.0 * asin(sqrt(CASE WHEN (
               pow(sin(radians(lat - prev_lat) / 2), 2)
               + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)) > 1.0 THEN 1.0 ELSE (
               pow(sin(radians(lat - prev_lat) / 2), 2)
               + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)) END)) AS dist_m,
           CAST(floor(epoch(ts)) - floor(epoch(prev_ts)) AS DOUBLE) AS elapsed_s
    FROM linked WHERE prev_ts IS NOT NULL
),
speeds AS (
    SELECT *, CASE WHEN elapsed_s > 0 THEN dist_m / elapsed_s * 3.6 END AS speed_kmh FROM segs
)
SELECT line_id, direction, date_trunc('hour', ts) AS hour, count(*) AS segments,
       count(speed_kmh) AS timed, avg(speed_kmh) AS mean_kmh, max(speed_kmh) AS max_kmh
FROM speeds GROUP BY line_id, direction, date_trunc('hour', ts)
