-- Fleet positions feed: one row per line of each accepted snapshot, vehicles nested.
WITH screened AS (
    SELECT *,
           CASE WHEN status <> 200 THEN 'status'
                WHEN body IS NULL OR NOT coalesce(json_valid(body), false) THEN 'undecodable'
                WHEN coalesce(CASE WHEN json_type(body, rp) = 'ARRAY' THEN json_array_length(body, rp) END, 0) = 0
                    THEN 'empty' END AS reason
    FROM (SELECT *, CASE feed WHEN 'positions' THEN '$.l' WHEN 'line_positions' THEN '$.vs'
                              WHEN 'predictions' THEN '$.ps' WHEN 'garage' THEN '$.e' ELSE '$' END AS rp
          FROM api_responses)
),
ok AS (SELECT * FROM screened WHERE reason IS NULL AND feed = 'positions'),
lines AS (
    SELECT response_id, collected_at, d.hr AS feed_clock, unnest(d.l) AS l
    FROM (SELECT *, from_json(body, '{"hr":"VARCHAR","l":[{"c":"VARCHAR","cl":"BIGINT","sl":"BIGINT","lt0":"VARCHAR","lt1":"VARCHAR","qv":"BIGINT","vs":[{"p":"VARCHAR","a":"BOOLEAN","ta":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]}]}') AS d FROM ok)
)
SELECT response_id, collected_at, feed_clock, l.cl AS line_id, l.c AS line_code, l.sl AS direction,
       l.lt0 AS origin, l.lt1 AS destination, l.qv AS vehicle_count, l.vs AS vehicles
FROM lines
