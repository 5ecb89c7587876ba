-- Each distinct region position with the nearest stop within 50 m.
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
pts AS (SELECT DISTINCT vehicle_id, ts, lat, lon FROM region),
pairs AS (
    SELECT p.*, s.cp AS stop_id,
           2 * 6371000.0 * asin(sqrt(CASE WHEN (
               pow(sin(radians(s.py - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(s.py)) * pow(sin(radians(s.px - p.lon) / 2), 2)) > 1.0 THEN 1.0 ELSE (
               pow(sin(radians(s.py - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(s.py)) * pow(sin(radians(s.px - p.lon) / 2), 2)) END)) AS distance_m
    FROM pts p JOIN stop_catalog s
      ON s.py IS NOT NULL AND s.px IS NOT NULL AND abs(s.py - p.lat) < 0.001
)
SELECT vehicle_id, ts, lat, lon, stop_id, distance_m FROM pairs WHERE distance_m <= 50
QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts, lat, lon ORDER BY distance_m, stop_id) = 1
