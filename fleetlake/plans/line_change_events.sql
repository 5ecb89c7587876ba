-- Pings whose predecessor of the same vehicle was on another line.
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
distinct_pings AS (
    SELECT DISTINCT vehicle_id, ts, line_id FROM kp WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
),
trans AS (
    SELECT *, lag(ts) OVER w AS prev_ts, lag(line_id) OVER w AS from_line
    FROM distinct_pings
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, line_id NULLS FIRST)
)
SELECT vehicle_id, ts, from_line, line_id AS to_line,
       coalesce(abs(line_id - from_line) = 32768, false) AS same_route
FROM trans WHERE prev_ts IS NOT NULL AND line_id IS DISTINCT FROM from_line
