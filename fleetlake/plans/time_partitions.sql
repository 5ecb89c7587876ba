-- UTC date and hour partition values of each ingestion time.
SELECT msg_offset, ingested_at, strftime(ingested_at, '%Y-%m-%d') AS part_date,
       strftime(ingested_at, '%H') AS part_hour
FROM position_snapshots
