-- Running time of trips between two turns of the vehicle, per line and hour.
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
      AND epoch_us(collected_at) - epoch_us(ts) <= 300000000
),
trans AS (
    SELECT *, lag(ts) OVER w AS prev_ts, lag(line_id) OVER w AS from_line
    FROM distinct_pings
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, line_id NULLS FIRST)
),
marked AS (
    SELECT *, CASE WHEN prev_ts IS NULL OR line_id IS DISTINCT FROM from_line
                        OR epoch(ts) - epoch(prev_ts) > 900 THEN 1 ELSE 0 END AS is_start
    FROM trans
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY vehicle_id ORDER BY ts, line_id NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
    FROM marked
),
trips AS (
    SELECT vehicle_id, trip_no, any_value(line_id) AS line_id, min(ts) AS trip_start, max(ts) AS trip_end
    FROM numbered GROUP BY vehicle_id, trip_no
),
turned AS (
    SELECT *, lag(line_id) OVER w AS line_before, lead(line_id) OVER w AS line_after
    FROM trips WINDOW w AS (PARTITION BY vehicle_id ORDER BY trip_no)
)
SELECT line_id, date_trunc('hour', trip_start) AS hour, count(*) AS trips,
       avg(epoch(trip_end) - epoch(trip_start)) AS mean_s, median(epoch(trip_end) - epoch(trip_start)) AS median_s
FROM turned WHERE abs(line_id - line_before) = 32768 AND abs(line_id - line_after) = 32768
GROUP BY ALL
