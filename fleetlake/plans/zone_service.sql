-- Vehicles, accessible vehicles and lines per city zone and hour, every ping against every edge.
WITH kept AS (
    SELECT * FROM position_snapshots
    QUALIFY row_number() OVER (PARTITION BY cl, collected_at ORDER BY ingested_at DESC, msg_offset DESC) = 1
), pings AS (
    SELECT v.p AS p, v.a AS a, v.py AS y, v.px AS x, cl,
           coalesce(try_strptime(v.ta, '%Y-%m-%dT%H:%M:%SZ'),
                    try_strptime(v.ta, '%Y-%m-%d %H:%M:%S'),
                    try_strptime(v.ta, '%Y-%m-%dT%H:%M:%S')) AS ts
    FROM (SELECT cl, unnest(vs) AS v FROM kept)
    WHERE v.p IS NOT NULL AND v.py IS NOT NULL AND v.px IS NOT NULL AND NOT (v.py = 0 AND v.px = 0)
), edges AS (
    SELECT zone_id, py AS y1, px AS x1,
           coalesce(lead(py) OVER ring, first_value(py) OVER ring) AS y2,
           coalesce(lead(px) OVER ring, first_value(px) OVER ring) AS x2
    FROM service_zones WINDOW ring AS (PARTITION BY zone_id, ring ORDER BY seq)
), spots AS (
    SELECT DISTINCT y, x FROM pings WHERE ts IS NOT NULL
), inside AS (
    SELECT y, x, zone_id FROM (
        SELECT y, x, zone_id, y1, x1, y2, x2,
               greatest(0, least(1, ((y - y1) * (y2 - y1) + (x - x1) * (x2 - x1))
                                    / nullif((y2 - y1) ** 2 + (x2 - x1) ** 2, 0))) AS t
        FROM spots, edges)
    GROUP BY y, x, zone_id
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 1
        OR min(sqrt((y - y1 - t * (y2 - y1)) ** 2 + (x - x1 - t * (x2 - x1)) ** 2)) <= 1e-9
)
SELECT zone_id, date_trunc('hour', ts) AS hour, count(DISTINCT p) AS vehicles,
       count(DISTINCT p) FILTER (a) AS accessible_vehicles, count(DISTINCT cl) AS lines
FROM pings JOIN inside USING (y, x) WHERE ts IS NOT NULL
GROUP BY zone_id, date_trunc('hour', ts)
