-- Vehicles and distinct vehicles per company and area in each garage snapshot.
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
areas AS (SELECT response_id, collected_at, unnest(d.e) AS e
          FROM (SELECT *, from_json(body, '{"hr":"VARCHAR","e":[{"c":"BIGINT","a":"BIGINT","v":[{"p":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]}]}') AS d FROM ok))
SELECT response_id, collected_at, e.c AS company, e.a AS area,
       CAST(coalesce(len(e.v), 0) AS INTEGER) AS vehicles,
       CAST(coalesce(len(list_distinct(list_filter([x.p FOR x IN e.v], lambda p: p IS NOT NULL))), 0) AS BIGINT)
           AS distinct_vehicles
FROM areas
