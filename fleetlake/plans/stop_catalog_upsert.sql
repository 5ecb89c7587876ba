-- Stop catalogue upserted with the newest stop records of search responses.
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
ok AS (SELECT * FROM screened WHERE reason IS NULL AND feed = 'stops'),
hits AS (SELECT response_id, collected_at,
                unnest(from_json(body, '[{"cp":"BIGINT","np":"VARCHAR","ed":"VARCHAR","py":"DOUBLE","px":"DOUBLE"}]')) AS r
         FROM ok),
updates AS (
    SELECT r.cp AS cp, r.np AS np, r.ed AS ed, r.py AS py, r.px AS px FROM hits WHERE r.cp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.cp ORDER BY collected_at DESC, response_id DESC) = 1
)
SELECT cp, np, ed, py, px, 'feed' AS source FROM updates
UNION ALL
SELECT cp, np, ed, py, px, 'catalog' FROM stop_catalog WHERE cp NOT IN (SELECT cp FROM updates)
