-- Per catalogued line: snapshot rows and the latest collection.
SELECT l.cl, l.lt, l.sl, count(s.cl) AS snapshot_rows, max(s.collected_at) AS last_collected_at
FROM line_catalog l LEFT JOIN position_snapshots s ON s.cl = l.cl
GROUP BY l.cl, l.lt, l.sl
