-- How far ahead predictions reach per line and hour.
WITH kept AS (
    SELECT * FROM prediction_snapshots
    QUALIFY row_number() OVER (PARTITION BY request_key, collected_at
                               ORDER BY ingested_at DESC, msg_offset DESC) = 1
),
preds AS (
    SELECT request_key AS line_id, collected_at, hr, unnest(s.vs) AS v
    FROM (SELECT *, unnest(ps) AS s FROM kept)
),
ahead AS (
    SELECT line_id, collected_at,
           ((CAST(v.t[1:2] AS INTEGER) * 60 + CAST(v.t[4:5] AS INTEGER))
            - (CAST(hr[1:2] AS INTEGER) * 60 + CAST(hr[4:5] AS INTEGER)) + 1440) % 1440 AS minutes_ahead
    FROM preds
    WHERE regexp_full_match(v.t, '[0-9]{2}:[0-9]{2}') AND regexp_full_match(hr, '[0-9]{2}:[0-9]{2}')
)
SELECT line_id, date_trunc('hour', collected_at) AS hour, count(*) AS predictions,
       avg(minutes_ahead) AS mean_minutes, CAST(max(minutes_ahead) AS INTEGER) AS max_minutes
FROM ahead GROUP BY line_id, date_trunc('hour', collected_at)
