-- Clean predictions: latest copy per requested line and collection time.
WITH kept AS (
    SELECT * FROM prediction_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY request_key, collected_at ORDER BY ingested_at DESC, msg_offset DESC) = 1
)
SELECT request_key AS line_id, hr AS feed_clock, ps AS stops, collected_at, ingested_at,
       strftime(collected_at, '%Y-%m-%d') AS part_date, strftime(collected_at, '%H') AS part_hour
FROM kept
