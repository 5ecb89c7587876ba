-- Delay from collection to storage per ingestion run.
SELECT ingested_at, count(*) AS rows, min(collected_at) AS min_collected_at,
       max((epoch_us(ingested_at) - epoch_us(collected_at)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(collected_at)) / 1e6 > 3600) AS late_rows
FROM position_snapshots GROUP BY ingested_at
