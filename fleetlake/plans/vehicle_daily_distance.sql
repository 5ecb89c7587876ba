-- Kilometres each vehicle travelled between consecutive valid positions.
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
positioned AS (
    SELECT vehicle_id, ts, min({'lat': lat, 'lon': lon}) AS p
    FROM kp
    WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND NOT (lat = 0.0 AND lon = 0.0)
    GROUP BY vehicle_id, ts
),
steps AS (
    SELECT vehicle_id, ts, p.lat AS lat, p.lon AS lon,
           lag(p.lat) OVER w AS prev_lat, lag(p.lon) OVER w AS prev_lon
    FROM positioned WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)
)
SELECT vehicle_id, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(sum(2 * 6371000.0 * asin(sqrt(CASE WHEN (
               pow(sin(radians(lat - prev_lat) / 2), 2)
               + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)) > 1.0 THEN 1.0 ELSE (
               pow(sin(radians(lat - prev_lat) / 2), 2)
               + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)) END))), 0.0) / 1000 AS distance_km
FROM steps GROUP BY vehicle_id
