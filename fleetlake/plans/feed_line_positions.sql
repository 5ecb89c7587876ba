-- Positions of requested lines: one row per vehicle.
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
ok AS (SELECT * FROM screened WHERE reason IS NULL AND feed = 'line_positions'),
doc AS (SELECT response_id, request_key, collected_at,
               from_json(body, '{"hr":"VARCHAR","vs":[{"p":"VARCHAR","a":"BOOLEAN","ta":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]}') AS d FROM ok),
v AS (SELECT response_id, request_key, collected_at, d.hr AS feed_clock, unnest(d.vs) AS v FROM doc)
SELECT response_id,
       CASE WHEN regexp_full_match(request_key, '[0-9]+') THEN TRY_CAST(request_key AS BIGINT) END AS line_id,
       collected_at, feed_clock, v.p AS vehicle_id, v.a AS accessible, v.ta AS reported,
       v.py AS lat, v.px AS lon
FROM v
