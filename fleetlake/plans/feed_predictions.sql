-- Arrival predictions: one row per stop of each accepted response, vehicles nested.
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
ok AS (SELECT * FROM screened WHERE reason IS NULL AND feed = 'predictions'),
stops AS (
    SELECT response_id, request_key, collected_at, d.hr AS feed_clock, unnest(d.ps) AS s
    FROM (SELECT *, from_json(body, '{"hr":"VARCHAR","ps":[{"cp":"BIGINT","np":"VARCHAR","py":"DOUBLE","px":"DOUBLE","vs":[{"p":"VARCHAR","t":"VARCHAR","a":"BOOLEAN","ta":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]}]}') AS d FROM ok)
)
SELECT response_id,
       CASE WHEN regexp_full_match(request_key, '[0-9]+') THEN TRY_CAST(request_key AS BIGINT) END AS line_id,
       collected_at, feed_clock, s.cp AS stop_id, s.np AS stop_name, s.py AS stop_lat, s.px AS stop_lon,
       s.vs AS vehicles
FROM stops
