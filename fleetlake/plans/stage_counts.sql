-- Row counts at ingestion and up to the region filter.
WITH rp AS (
    SELECT msg_offset, collected_at, v.p AS vehicle_id, v.a AS accessible, v.ta AS reported,
           v.py AS lat, v.px AS lon, cl AS line_id, c AS line_code, sl AS direction,
           lt0 AS origin, lt1 AS destination,
           coalesce(try_strptime(v.ta, '%Y-%m-%dT%H:%M:%SZ'),
                    try_strptime(v.ta, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(v.ta, '%Y-%m-%dT%H:%M:%S')) AS ts
    FROM (SELECT *, unnest(vs) AS v FROM position_snapshots)
)
SELECT 'records' AS stage, (SELECT count(*) FROM position_snapshots) AS rows
UNION ALL SELECT 'pings', count(*) FROM rp
UNION ALL SELECT 'valid_pings', count(*) FROM rp WHERE ts IS NOT NULL
UNION ALL SELECT 'region_pings', count(*) FROM rp
    WHERE ts IS NOT NULL AND lat BETWEEN -23.60 AND -23.50 AND lon BETWEEN -46.50 AND -46.40
