-- Accessibility mart: percent of accessible pings and distinct active vehicles per instant.
WITH kept AS (
    SELECT * FROM position_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY cl, collected_at ORDER BY ingested_at DESC, msg_offset DESC) = 1
),
pings AS (
    SELECT cl AS line_id, c AS line_code, sl AS direction, lt0 AS origin, lt1 AS destination,
           unnest(vs) AS v
    FROM kept
),
timed AS (
    SELECT v.p AS vehicle_id, v.a AS accessible, v.py AS lat, v.px AS lon,
           line_id, line_code, direction, origin, destination,
           coalesce(try_strptime(v.ta, '%Y-%m-%dT%H:%M:%SZ'),
                    try_strptime(v.ta, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(v.ta, '%Y-%m-%dT%H:%M:%S')) AS ts
    FROM pings
),
region AS (
    SELECT * FROM timed
    WHERE ts IS NOT NULL AND lat BETWEEN -23.60 AND -23.50 AND lon BETWEEN -46.50 AND -46.40
)
SELECT ts,
       100.0 * count(*) FILTER (WHERE accessible) / count(*) AS pct_accessible,
       count(DISTINCT vehicle_id) AS active_fleet
FROM region GROUP BY ts
