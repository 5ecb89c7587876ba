-- Offsets read per topic partition by a run that ends at 15:00 UTC and by the run after it.
WITH ends AS (
    SELECT topic, partition, min("offset") AS stop FROM feed_messages
    WHERE epoch_us(timestamp) >= epoch_us(TIMESTAMP '2026-03-02 15:00:00') GROUP BY ALL
)
SELECT CASE WHEN stop IS NULL OR "offset" < stop THEN 1 ELSE 2 END AS run, topic, partition,
       min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages
FROM feed_messages LEFT JOIN ends USING (topic, partition) GROUP BY ALL
