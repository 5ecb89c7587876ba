-- Line ids of the position feed against the line catalogue.
WITH feed AS (
    SELECT cl, count(*) AS feed_rows, max(collected_at) AS last_seen
    FROM position_snapshots WHERE cl IS NOT NULL GROUP BY cl
),
cat AS (SELECT DISTINCT cl FROM line_catalog WHERE cl IS NOT NULL)
SELECT coalesce(cat.cl, feed.cl) AS cl, cat.cl IS NOT NULL AS in_catalog, feed.cl IS NOT NULL AS in_feed,
       coalesce(feed.feed_rows, 0) AS feed_rows, feed.last_seen
FROM cat FULL OUTER JOIN feed ON cat.cl = feed.cl
