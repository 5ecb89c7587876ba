-- Fleet records of the watched line ids.
WITH watched AS (
    SELECT DISTINCT CAST(k AS BIGINT) AS cl FROM (
        SELECT regexp_replace(replace(text, chr(13), ''), '^\s+|\s+$', '', 'g') AS k
        FROM watch_list WHERE file = 'line_ids.txt')
    WHERE regexp_full_match(k, '[0-9]+')
)
SELECT msg_offset, cl, collected_at FROM position_snapshots WHERE cl IN (SELECT cl FROM watched)
