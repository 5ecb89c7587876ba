-- Vehicles predicted at each stop by each line's latest response.
WITH latest AS (
    SELECT * FROM prediction_snapshots
    QUALIFY row_number() OVER (PARTITION BY request_key
                               ORDER BY collected_at DESC, ingested_at DESC, msg_offset DESC) = 1
),
preds AS (
    SELECT request_key AS line_id, collected_at, s.cp AS stop_id, unnest(s.vs) AS v
    FROM (SELECT *, unnest(ps) AS s FROM latest)
),
board AS (
    SELECT line_id, stop_id, v.p AS vehicle_id, min(v.t) AS predicted, max(collected_at) AS collected_at
    FROM preds WHERE v.p IS NOT NULL GROUP BY line_id, stop_id, v.p
)
SELECT b.line_id, b.stop_id, b.vehicle_id, b.predicted, b.collected_at, c.np AS stop_name
FROM board b LEFT JOIN stop_catalog c ON c.cp = b.stop_id
