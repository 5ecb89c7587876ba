-- Duplicate deliveries per collection hour.
SELECT date_trunc('hour', collected_at) AS hour, count(*) AS rows,
       count(DISTINCT {'cl': cl, 'collected_at': collected_at}) AS keys,
       count(*) - count(DISTINCT {'cl': cl, 'collected_at': collected_at}) AS surplus,
       count(*) - count(DISTINCT {'i': ingested_at, 'o': msg_offset, 'c': cl, 'a': collected_at,
                                  'code': c, 's': sl, 'x': lt0, 'y': lt1, 'q': qv, 'v': vs, 'h': hr}) AS exact_repeats
FROM position_snapshots GROUP BY date_trunc('hour', collected_at)
