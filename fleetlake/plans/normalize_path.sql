-- Garage payloads flattened along areas then vehicles.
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
ok AS (SELECT * FROM screened WHERE reason IS NULL AND feed = 'garage'),
areas AS (SELECT response_id, collected_at, d.hr AS feed_clock, unnest(d.e) AS e
          FROM (SELECT *, from_json(body, '{"hr":"VARCHAR","e":[{"c":"BIGINT","a":"BIGINT","v":[{"p":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]}]}') AS d FROM ok)),
vehicles AS (SELECT response_id, collected_at, feed_clock, e.c AS company, e.a AS area, unnest(e.v) AS v FROM areas)
SELECT response_id, collected_at, feed_clock, company, area, v.p AS vehicle_id, v.py AS lat, v.px AS lon
FROM vehicles
