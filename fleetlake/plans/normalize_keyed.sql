-- Keyed responses flattened to one row per record-array element.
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
ok AS (SELECT * FROM screened WHERE reason IS NULL AND feed IN ('positions', 'line_positions', 'predictions', 'garage'))
SELECT response_id, feed, CAST(i - 1 AS INTEGER) AS element_index, request_key, collected_at,
       json_extract_string(body, '$.hr') AS feed_clock
FROM ok, range(1, CAST(json_array_length(body, rp) AS BIGINT) + 1) AS t(i)
