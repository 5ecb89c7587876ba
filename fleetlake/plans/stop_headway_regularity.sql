-- Count, mean and spread of passage headways per stop, line and hour.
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
    SELECT vehicle_id, ts, min({'lat': lat, 'lon': lon, 'line_id': line_id}) AS p
    FROM kp
    WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND NOT (lat = 0.0 AND lon = 0.0)
    GROUP BY vehicle_id, ts
),
pts AS (SELECT vehicle_id, ts, p.lat AS lat, p.lon AS lon, p.line_id AS line_id FROM positioned),
pairs AS (
    SELECT vehicle_id, ts, stop_id, 2 * 6371000.0 * asin(sqrt(CASE WHEN hav > 1.0 THEN 1.0 ELSE hav END)) AS d
    FROM (
        SELECT p.vehicle_id, p.ts, s.cp AS stop_id,
               pow(sin(radians(s.py - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(s.py)) * pow(sin(radians(s.px - p.lon) / 2), 2) AS hav
        FROM pts p JOIN stop_catalog s
          ON s.py IS NOT NULL AND s.px IS NOT NULL AND abs(s.py - p.lat) < 0.001)
),
near AS (
    SELECT vehicle_id, ts, stop_id FROM pairs WHERE d <= 50
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY d, stop_id) = 1
),
placed AS (SELECT p.vehicle_id, p.ts, p.line_id, n.stop_id FROM pts p LEFT JOIN near n USING (vehicle_id, ts)),
marked AS (
    SELECT *, CASE WHEN stop_id IS NOT NULL
                    AND (lag(ts) OVER w IS NULL OR lag(stop_id) OVER w IS DISTINCT FROM stop_id)
                   THEN 1 ELSE 0 END AS is_start
    FROM placed WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY vehicle_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
    FROM marked
),
visits AS (
    SELECT vehicle_id, stop_id, arg_min(line_id, ts) AS line_id, min(ts) AS arrived_at
    FROM numbered WHERE stop_id IS NOT NULL GROUP BY vehicle_id, stop_id, visit
),
linked AS (
    SELECT *, lag(vehicle_id) OVER w AS prev_vehicle_id, lag(arrived_at) OVER w AS prev_arrived_at
    FROM visits WINDOW w AS (PARTITION BY stop_id, line_id ORDER BY arrived_at, vehicle_id NULLS FIRST)
),
gaps AS (
    SELECT stop_id, line_id, arrived_at, (epoch_us(arrived_at) - epoch_us(prev_arrived_at)) / 1e6 AS headway_s
    FROM linked WHERE prev_vehicle_id IS NOT NULL AND vehicle_id <> prev_vehicle_id
)
SELECT stop_id, line_id, date_trunc('hour', arrived_at) AS hour, count(*) AS headways,
       avg(headway_s) AS mean_s, stddev_samp(headway_s) AS stddev_s,
       CASE WHEN avg(headway_s) <> 0 THEN stddev_samp(headway_s) / avg(headway_s) END AS cv
FROM gaps GROUP BY stop_id, line_id, date_trunc('hour', arrived_at)
