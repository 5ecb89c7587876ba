"""Layer jobs: raw ingestion, clean-layer merges, mart refreshes and the whole lake refresh.

Data flows raw -> clean -> marts.  The raw layer appends what arrives,
partitioned by ingestion date and hour.  The clean layer keeps one row per key,
partitioned by *collection* date and hour, so a late replay of a key lands in
the partition that already holds it and a merge only reads the partitions its
batch touches.  Marts are recomputed from the clean layer and published as new
versions, readable by SQL under their names.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetlake.config import fresh_dir, stored_for_run, use_utc
from fleetlake.functions.geo import REGION, BoundingBox
from fleetlake.functions.time import partition_date, partition_hour
from fleetlake.operators import marts, pings
from fleetlake.operators.snapshots import latest_per_key, merge_by_key
from fleetlake.schemas import LINE_SNAPSHOT, PREDICTION_STOP, TOPIC_FEEDS
from fleetlake.sources import responses as resp
from fleetlake.sources import topics
from fleetlake.sources.lake import (
    PARTITION_COLUMNS,
    Versions,
    append_partitioned,
    commit_merge,
    in_partitions,
    ingestion_instant,
    publish_mart,
    path_exists,
    read_stored,
    since_last_commit,
)
from fleetlake.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Clean fleet positions: one row per (line_id, collected_at).
CLEAN_POSITIONS_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("line_code", StringType(), True),
        StructField("origin", StringType(), True),
        StructField("destination", StringType(), True),
        StructField("direction", LongType(), True),
        StructField("vehicle_count", LongType(), True),
        StructField("vehicles", LINE_SNAPSHOT["vs"].dataType, True),
        StructField("collected_at", TimestampType(), True),
        StructField("ingested_at", TimestampType(), True),
        StructField("record_key", StringType(), True),
        StructField("part_date", StringType(), True),
        StructField("part_hour", StringType(), True),
    ]
)

# Clean predictions: one response per (line_id, collected_at).
CLEAN_PREDICTIONS_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("feed_clock", StringType(), True),
        StructField("stops", ArrayType(PREDICTION_STOP), True),
        StructField("collected_at", TimestampType(), True),
        StructField("ingested_at", TimestampType(), True),
        StructField("part_date", StringType(), True),
        StructField("part_hour", StringType(), True),
    ]
)

POSITION_KEY = ("line_id", "collected_at")


# ---------------------------------------------------------------- raw layer


def append_stamped(df: DataFrame, path: str, at: datetime) -> bool:
    """Append a batch stamped with one ingestion time, partitioned by its UTC date and hour.

    An empty batch writes nothing.  Returns whether anything was written.
    """
    stamp = F.lit(at).cast("timestamp")
    stamped = df.withColumn("ingested_at", stamp).withColumn(
        "part_date", partition_date(stamp)
    ).withColumn("part_hour", partition_hour(stamp))
    return append_partitioned(stamped, path)


def run_bronze(
    spark: SparkSession,
    source: topics.TopicSource | topics.LandedMessages,
    raw_root: str,
    at: datetime | None = None,
    topic_feeds: Mapping[str, str] = TOPIC_FEEDS,
    before: datetime | None = None,
) -> DataFrame:
    """Land every feed topic in its own raw folder; returns counts per topic.

    Each message whose value is one complete JSON object is decoded under its
    feed's record schema and appended to ``raw_root/<feed>``, stamped with one
    ingestion time for the whole run and partitioned by its date and hour.
    Other values go to ``raw_root/_rejected`` with their topic and offset.

    Like a topic consumer, the job commits the offsets it stored per topic
    partition in a small ledger (``raw_root/_offsets``); the next run starts
    after them, so it reads only what is new.  Offsets written by a run
    that failed before its commit are skipped as well.  A topic without new
    messages writes nothing.  With ``before`` each topic partition is read up to its
    first message of that time.
    """
    at = at or ingestion_instant()
    stamp = F.lit(at).cast("timestamp")
    ledger = f"{raw_root}/_offsets"
    committed = read_stored(spark, ledger, _LEDGER)
    reached, last_commit = None, None
    if committed is not None:
        reached = committed.groupBy("topic", "partition").agg(
            F.max("last_offset").alias("last_offset"), F.max_by("last_time", "last_offset").alias("last_time")
        )
        last_commit = committed.agg(F.max("committed_at")).first()[0]
    msgs = source.read(spark, list(topic_feeds), reached, before).withColumn(
        "ok", F.coalesce(topics.is_json_object(topics.as_text(F.col("value"))), F.lit(False))
    )
    unledgered = _stored_since(spark, raw_root, topic_feeds, last_commit)
    if unledgered is not None:
        msgs = msgs.join(unledgered, ["topic", "partition", "offset"], "left_anti")
    # Stored, not cached: recomputing after a write would see its offsets as stored.
    with stored_for_run(msgs, "new-messages") as msgs:
        counts = msgs.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.max_by("timestamp", "offset").alias("last_time"),
            F.count(F.lit(1)).alias("messages"),
            F.count_if("ok").alias("decoded"),
        ).collect()
        present: dict[str, tuple[int, int]] = {}
        for r in counts:
            d, n = present.get(r["topic"], (0, 0))
            present[r["topic"]] = (d + r["decoded"], n + r["messages"])
        stamped = [stamp.alias("ingested_at"), partition_date(stamp).alias("part_date"), partition_hour(stamp).alias("part_hour")]
        for topic, feed in topic_feeds.items():
            decoded, _ = present.get(topic, (0, 0))
            if decoded:
                schema = topics.record_schema(topic)
                good = topics.decode_messages(msgs.where((F.col("topic") == topic) & F.col("ok")), schema)
                good.select(
                    *[f.name for f in schema.fields], "topic", "partition", "offset", *stamped
                ).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(f"{raw_root}/{feed}")
        if any(n > d for d, n in present.values()):
            msgs.where(~F.col("ok")).select(
                "topic", "partition", "offset", topics.as_text(F.col("value")).alias("json"), *stamped
            ).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(f"{raw_root}/_rejected")
        if counts:
            spark.createDataFrame(
                [tuple(r[c] for c in ("topic", "partition", "first_offset", "last_offset", "messages", "last_time")) for r in counts],
                f"{_OFFSETS}, last_time timestamp",
            ).withColumn("committed_at", stamp).coalesce(1).write.mode("append").parquet(ledger)
    return spark.createDataFrame(
        [(t, n, d, n - d) for t, (d, n) in sorted(present.items())],
        "topic string, messages bigint, decoded bigint, rejected bigint",
    )


# What one run read of each topic partition.
_OFFSETS = "topic string, partition int, first_offset bigint, last_offset bigint, messages bigint"
# The ledger as stored; entries of older versions have no time of the last message.
_LEDGER = f"{_OFFSETS}, last_time timestamp, committed_at timestamp"


def ingestion_runs(spark: SparkSession, raw_root: str) -> DataFrame:
    """The offsets that each raw-layer run read per topic partition, runs numbered from 1 in time order."""
    ledger = read_stored(spark, f"{raw_root}/_offsets")
    if ledger is None:
        return spark.createDataFrame([], f"run int, {_OFFSETS}")
    times = ledger.select("committed_at").distinct()
    number = F.row_number().over(Window.orderBy("committed_at")).alias("run")  # one row per run
    numbered = times.select("committed_at", number)
    return ledger.join(numbered, "committed_at").select("run", "topic", "partition", "first_offset", "last_offset", "messages")


def _stored_since(
    spark: SparkSession, raw_root: str, topic_feeds: Mapping[str, str], since: datetime | None
) -> DataFrame | None:
    """Offsets stored by a run that died before committing them to the ledger.

    Only partitions from the hour of the last commit on are read, so a rerun
    after a failure skips what the failed run already wrote, at the cost of
    the hours since the last successful run.
    """
    parts = []
    for folder in sorted({*topic_feeds.values(), "_rejected"}):
        stored = read_stored(spark, f"{raw_root}/{folder}")
        if stored is None:
            continue
        if since is not None:
            stamp = F.lit(since).cast("timestamp")
            day, hour = partition_date(stamp), partition_hour(stamp)
            recent = (F.col("part_date") > day) | ((F.col("part_date") == day) & (F.col("part_hour") >= hour))
            stored = stored.where(recent & (F.col("ingested_at") > stamp))
        parts.append(stored.select("topic", "partition", "offset"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_ingest(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Raw layer job over the topic archive: decode, stamp and append each topic's records."""
    use_utc(spark)
    source = topics.TopicSource(table_path=table_path(tables_dir, "feed_messages"))
    return run_bronze(spark, source, raw_root or fresh_dir(spark, "bronze"))


def topic_catch_up(
    spark: SparkSession,
    tables_dir: str,
    raw_root: str | None = None,
    pause: datetime = datetime(2026, 3, 2, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Ingest the topic archive in two runs, the second from where the first stopped at ``pause``.

    Returns what each run read of each topic partition.
    """
    use_utc(spark)
    source = topics.TopicSource(table_path=table_path(tables_dir, "feed_messages"))
    root = raw_root or fresh_dir(spark, "topic-catch-up")
    run_bronze(spark, source, root, before=pause)
    run_bronze(spark, source, root)
    return ingestion_runs(spark, root)


# -------------------------------------------------------------- clean layer


def clean_positions(raw: DataFrame, order: Sequence[str] = ("ingested_at", "msg_offset")) -> DataFrame:
    """Raw fleet records as clean rows: one per (line id, collection time), readable names.

    The latest copy of a key wins (``order`` descending).  ``record_key`` labels
    the row as ``<line id>-<collection time>``, or the time alone for a null
    line id; the key columns themselves, not the label, decide identity.
    """
    kept = latest_per_key(raw, keys=["cl", "collected_at"], order=list(order))
    stamp = F.date_format(
        F.to_utc_timestamp(F.col("collected_at"), F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    return kept.select(
        F.col("cl").alias("line_id"),
        F.col("c").alias("line_code"),
        F.col("lt0").alias("origin"),
        F.col("lt1").alias("destination"),
        F.col("sl").alias("direction"),
        F.col("qv").alias("vehicle_count"),
        F.col("vs").alias("vehicles"),
        "collected_at",
        "ingested_at",
        F.concat_ws("-", F.col("cl").cast("string"), stamp).alias("record_key"),
        partition_date(F.col("collected_at")).alias("part_date"),
        partition_hour(F.col("collected_at")).alias("part_hour"),
    )


def clean_predictions(raw: DataFrame) -> DataFrame:
    """Raw prediction responses as clean rows: one per (requested line, collection time)."""
    kept = latest_per_key(raw, keys=["request_key", "collected_at"], order=["ingested_at", "msg_offset"])
    return kept.select(
        F.col("request_key").alias("line_id"),
        F.col("hr").alias("feed_clock"),
        F.col("ps").alias("stops"),
        "collected_at",
        "ingested_at",
        partition_date(F.col("collected_at")).alias("part_date"),
        partition_hour(F.col("collected_at")).alias("part_hour"),
    )


def merge_into_clean(
    spark: SparkSession,
    batch: DataFrame,
    clean_path: str,
    schema: StructType,
    keys: Sequence[str] = POSITION_KEY,
) -> bool:
    """Append the batch's rows whose keys the clean table lacks; stored rows win.

    Only the partitions the batch touches are read from the stored table (their
    list is one row per collection hour).  A stored table that exists but
    cannot be read raises.  Merging the same batch twice appends nothing the
    second time.  Returns whether anything was written.
    """
    stored = read_stored(spark, clean_path, schema)
    if stored is not None:
        # Used for the list of hours and for the merge; computed once.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        touched = [tuple(r) for r in batch.select(*PARTITION_COLUMNS).distinct().collect()]
        new = merge_by_key(batch, stored.where(in_partitions(touched)).select(*keys), keys)
        try:
            return bool(touched) and append_partitioned(new.select(*[f.name for f in schema.fields]), clean_path)
        finally:
            batch.unpersist()
    return append_partitioned(batch.select(*[f.name for f in schema.fields]), clean_path)


def merge_append(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str]) -> bool:
    """Append to the table at ``path`` the batch rows whose keys it lacks (null-safe).

    Stored rows win; with no stored table every batch row is appended.  A
    stored table that exists but cannot be read raises.  Appending the same
    batch twice adds nothing the second time.
    """
    stored = read_stored(spark, path)
    rows = batch if stored is None else merge_by_key(batch, stored.select(*keys), keys)
    if rows.isEmpty():
        return False
    rows.write.mode("append").parquet(path)
    return True


def read_clean(spark: SparkSession, clean_path: str, schema: StructType) -> DataFrame:
    """The clean table, partition values kept as text."""
    return spark.read.schema(schema).option("basePath", clean_path).parquet(clean_path)


def refresh_clean_positions(spark: SparkSession, raw: DataFrame, clean_path: str) -> bool:
    """Merge raw fleet records into the clean positions table."""
    return merge_into_clean(spark, clean_positions(raw), clean_path, CLEAN_POSITIONS_SCHEMA)


def refresh_clean_predictions(spark: SparkSession, raw: DataFrame, clean_path: str) -> bool:
    """Merge raw prediction responses into the clean predictions table."""
    return merge_into_clean(spark, clean_predictions(raw), clean_path, CLEAN_PREDICTIONS_SCHEMA)


def silver_positions_refresh(spark: SparkSession, tables_dir: str, clean_path: str | None = None) -> DataFrame:
    """Clean layer job for fleet positions; returns the clean table after the run."""
    use_utc(spark)
    path = clean_path or fresh_dir(spark, "silver-positions")
    refresh_clean_positions(spark, read_table(spark, tables_dir, "position_snapshots"), path)
    return read_clean(spark, path, CLEAN_POSITIONS_SCHEMA)


def silver_predictions_refresh(spark: SparkSession, tables_dir: str, clean_path: str | None = None) -> DataFrame:
    """Clean layer job for arrival predictions; returns the clean table after the run."""
    use_utc(spark)
    path = clean_path or fresh_dir(spark, "silver-predictions")
    refresh_clean_predictions(spark, read_table(spark, tables_dir, "prediction_snapshots"), path)
    return read_clean(spark, path, CLEAN_PREDICTIONS_SCHEMA)


# ------------------------------------------------------------- mart layer


def as_snapshots(clean: DataFrame) -> DataFrame:
    """Clean rows back in the feed's field names, the shape the ping operators read."""
    return clean.select(
        F.col("line_id").alias("cl"),
        F.col("line_code").alias("c"),
        F.col("direction").alias("sl"),
        F.col("origin").alias("lt0"),
        F.col("destination").alias("lt1"),
        F.col("vehicle_count").alias("qv"),
        F.col("vehicles").alias("vs"),
        "collected_at",
        "ingested_at",
        F.lit(0).cast("bigint").alias("msg_offset"),
    )


def refresh_marts(
    spark: SparkSession,
    snapshots: DataFrame,
    gold_root: str,
    box: BoundingBox = REGION,
    window_s: int = 300,
    counts: dict[str, int] | None = None,
    versions: Versions | None = None,
) -> dict[str, int]:
    """Recompute the six marts from the snapshots and publish each as a new version.

    The region pings and the segments feed several marts, so they are persisted
    for the run and released after it.  Pings before and after the region
    filter are counted with ``observe`` during the same scan (no extra pass),
    logged and, when ``counts`` is given, stored in it.  A caller that refreshes
    repeatedly passes its ``versions`` and removes the replaced ones.  Returns the
    row count of each mart.
    """
    observed = Observation("pings")
    scanned = snapshots.observe(observed, *pings.stage_count_columns(box))
    region = pings.region_pings(scanned, box).persist(StorageLevel.MEMORY_AND_DISK)
    segs = marts.segments(region).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {
            "region_positions": marts.region_positions(region),
            "vehicle_speed": marts.vehicle_speed(segs, window_s),
            "line_speed": marts.line_speed(segs, window_s),
            "headway": marts.headway(region),
            "grid_density": marts.grid_density(region),
            "accessibility_share": marts.accessibility_share(region),
        }
        rows = {}
        for name, df in outputs.items():
            rows[name] = publish_mart(spark, df, gold_root, name, versions).count()
        stages = {k: int(v) for k, v in observed.get.items()}
        log.info("pings %(pings)d, valid %(valid_pings)d, in region %(region_pings)d", stages)
        if counts is not None:
            counts.update(stages)
        return rows
    finally:
        segs.unpersist()
        region.unpersist()


def _counts_frame(spark: SparkSession, label: str, counts: Mapping[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{label} string, rows bigint")


def gold_marts_refresh(spark: SparkSession, tables_dir: str, gold_root: str | None = None) -> DataFrame:
    """Analytic layer job: the six marts from the fleet snapshots, each replaced by a new version."""
    use_utc(spark)
    snaps = read_table(spark, tables_dir, "position_snapshots")
    rows = refresh_marts(spark, snaps, gold_root or fresh_dir(spark, "gold"))
    return _counts_frame(spark, "mart", rows)


# -------------------------------------------------------------- whole lake


def responses_as_snapshots(responses: DataFrame, at: datetime) -> DataFrame:
    """Line snapshots flattened from accepted fleet responses, in the feed's field names.

    The response id stands in for the message offset, so among copies of a
    key the latest landed response wins, and within one response the line
    listed last.
    """
    lines = resp.fleet_positions(responses)
    return lines.select(
        F.col("line_id").alias("cl"),
        F.col("line_code").alias("c"),
        F.col("direction").alias("sl"),
        F.col("origin").alias("lt0"),
        F.col("destination").alias("lt1"),
        F.col("vehicle_count").alias("qv"),
        F.col("vehicles").alias("vs"),
        F.col("feed_clock").alias("hr"),
        "collected_at",
        F.lit(at).cast("timestamp").alias("ingested_at"),
        F.col("response_id").alias("msg_offset"),
        "element_index",
    )


def run_lake(spark: SparkSession, responses: DataFrame, lake_root: str, at: datetime | None = None) -> dict[str, int]:
    """One batch call from raw fleet responses to marts, writing every layer.

    Raw: whole responses with their request key, by ingestion date and hour,
    each response once however often the call is repeated; rejected ones
    apart with their reason.  Clean: line snapshots merged by key, from every
    landed response that no finished merge has taken up, so a call completes
    what a failed one left.  Marts: the six marts recomputed from the clean
    table.  The counts of responses describe this call.
    """
    at = at or ingestion_instant()
    stamp = F.lit(at).cast("timestamp")
    positions = responses.where(F.col("feed") == "positions")
    landed = read_stored(spark, f"{lake_root}/raw/responses")
    if landed is not None:
        # A rerun lands only responses not stored before (ids are unique; one column is read).
        positions = positions.join(landed.select("response_id").distinct(), "response_id", "left_anti")
    judged = resp.screen(positions).drop("_body").withColumn("ingested_at", stamp).withColumn(
        "part_date", partition_date(stamp)
    ).withColumn("part_hour", partition_hour(stamp))
    # Stored, not cached: recomputing after the append would see the new rows as stored.
    with stored_for_run(judged, "new-responses") as judged:
        rejected = judged.where(~F.col("accepted"))
        noted = read_stored(spark, f"{lake_root}/raw/rejected")
        if noted is not None:
            rejected = rejected.join(noted.select("response_id").distinct(), "response_id", "left_anti")
        # Before the responses: a call that dies between the two judges them again.
        append_partitioned(rejected, f"{lake_root}/raw/rejected")
        append_partitioned(judged.drop("accepted", "reason"), f"{lake_root}/raw/responses")
        counts = judged.agg(F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("ok")).first()
        clean_path = f"{lake_root}/clean/positions"
        if path_exists(spark, f"{lake_root}/raw/responses"):
            stored_raw = spark.read.option("basePath", f"{lake_root}/raw/responses").parquet(f"{lake_root}/raw/responses")
            merged = f"{lake_root}/clean/_merged"
            snaps = responses_as_snapshots(since_last_commit(spark, stored_raw, merged), at)
            merge_into_clean(
                spark,
                clean_positions(snaps, order=("ingested_at", "msg_offset", "element_index")),
                clean_path,
                CLEAN_POSITIONS_SCHEMA,
            )
            commit_merge(spark, merged, at)
    if path_exists(spark, clean_path):
        clean = as_snapshots(read_clean(spark, clean_path, CLEAN_POSITIONS_SCHEMA))
    else:
        clean = as_snapshots(spark.createDataFrame([], CLEAN_POSITIONS_SCHEMA))
    result = {"responses": int(counts["n"]), "accepted": int(counts["ok"])}
    stages: dict[str, int] = {}
    marts_rows = refresh_marts(spark, clean, f"{lake_root}/gold", counts=stages)
    result["line_snapshots"] = stages["records"]
    result.update({k: stages[k] for k in ("pings", "valid_pings", "region_pings")})
    result.update(marts_rows)
    return result


def lake_refresh(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """From raw fleet responses to published marts in one call; row counts per stage."""
    use_utc(spark)
    responses = read_table(spark, tables_dir, "api_responses")
    counts = run_lake(spark, responses, lake_root or fresh_dir(spark, "lake"))
    return _counts_frame(spark, "stage", counts)
