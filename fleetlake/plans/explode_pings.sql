-- One flat ping per vehicle element of every raw record.
SELECT msg_offset, collected_at, v.p AS vehicle_id, v.a AS accessible, v.ta AS reported,
       v.py AS lat, v.px AS lon, cl AS line_id, c AS line_code, sl AS direction,
       lt0 AS origin, lt1 AS destination
FROM (SELECT *, unnest(vs) AS v FROM position_snapshots)
