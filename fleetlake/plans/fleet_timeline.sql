-- Position of each vehicle at full five minutes, interpolated over at most 900 s.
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
    SELECT vehicle_id, epoch_us(ts) AS t, p.lat AS lat, p.lon AS lon,
           lag(epoch_us(ts)) OVER w AS t0, lag(p.lat) OVER w AS lat0, lag(p.lon) OVER w AS lon0
    FROM positioned WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)
),
instants AS (
    SELECT DISTINCT t // 300000000 * 300000000 AS moment
    FROM (SELECT unnest([t, t - 300000000, t - 600000000]) AS t FROM steps)
)
SELECT vehicle_id, make_timestamp(moment) AS instant,
       CASE WHEN moment = t THEN lat ELSE lat0 + (lat - lat0) * (moment - t0) / (t - t0) END AS lat,
       CASE WHEN moment = t THEN lon ELSE lon0 + (lon - lon0) * (moment - t0) / (t - t0) END AS lon
FROM steps JOIN instants ON moment <= t AND (moment = t OR (moment > t0 AND t - t0 <= 900000000))
