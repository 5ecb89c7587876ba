-- The twenty busiest grid cells of the region.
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
cells AS (
    SELECT CAST(round(CAST(lat AS DECIMAL(12, 8)), 3) AS DOUBLE) AS cell_lat, CAST(round(CAST(lon AS DECIMAL(12, 8)), 3) AS DOUBLE) AS cell_lon, count(*) AS pings
    FROM region GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY pings DESC, cell_lat, cell_lon) AS INTEGER) AS rank,
       cell_lat, cell_lon, pings
FROM cells ORDER BY rank LIMIT 20
