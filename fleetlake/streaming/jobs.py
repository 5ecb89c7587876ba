"""Streaming queries of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.time import partition_date, partition_hour
from fleetlake.plans import layers
from fleetlake.operators import live
from fleetlake.sources.lake import Versions, read_latest
from fleetlake.streaming.incremental import IncrementalMarts
from fleetlake.sources.topics import TopicSource, as_text

# The refresh period of the lake.
DEFAULT_TRIGGER = "5 minutes"


def _trigger(writer, trigger: str | None):
    """``None`` runs until caught up and stops; text is a processing-time period."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def raw_messages(stream: DataFrame) -> DataFrame:
    """Topic messages as raw rows: value as text, stamped per micro-batch with its ingestion time."""
    now = F.current_timestamp()
    return stream.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        as_text(F.col("value")).alias("json"),
        now.alias("ingested_at"),
        partition_date(now).alias("part_date"),
        partition_hour(now).alias("part_hour"),
    )


def start_raw_ingest(
    spark: SparkSession,
    source: TopicSource,
    raw_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    topics: list[str] | None = None,
) -> StreamingQuery:
    """Land new topic messages in ``raw_path``, partitioned by ingestion date and hour.

    Every message is kept as text, rejected JSON included, so nothing is lost.
    The file sink commits each micro-batch in its log together with the source
    offsets, so after a stop the query resumes without loss or repeat.  Batch
    appends must use another folder: readers of this one see only the files in
    its commit log.
    """
    query = (
        raw_messages(source.read_stream(spark, topics))
        .writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("part_date", "part_hour")
    )
    return _trigger(query, trigger).start()


def start_clean_positions(
    snapshots: DataFrame,
    clean_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep the clean positions table free of duplicate line snapshots, however late a copy comes.

    Each micro-batch keeps one row per key and appends only keys the table
    lacks; the first stored copy of a key wins.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        layers.refresh_clean_positions(batch.sparkSession, batch, clean_path)

    query = snapshots.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(query, trigger).start()


def start_clean_predictions(
    responses: DataFrame,
    clean_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep one prediction response per requested line and collection time, across cycles."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        layers.refresh_clean_predictions(batch.sparkSession, batch, clean_path)

    query = responses.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(query, trigger).start()


def start_live_fleet(
    messages: DataFrame,
    fleet_path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep the table of every vehicle's current position up to date from the position topics.

    Each micro-batch publishes a new version of the table (one row per vehicle), so readers of
    ``read_latest`` see whole tables only.  A late report never replaces a newer one and a
    repeated micro-batch changes nothing.  The version before the newest stays for its readers.
    """
    versions = Versions(messages.sparkSession)

    def update(batch: DataFrame, epoch_id: int) -> None:
        known = read_latest(batch.sparkSession, fleet_path)
        versions.publish(live.latest_positions(live.vehicle_reports(batch), known), fleet_path)
        versions.remove_replaced(keep=2)

    query = messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(query, trigger).start()


def start_mart_refresh(
    snapshots: DataFrame,
    marts_root: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    window_s: int = 300,
) -> StreamingQuery:
    """Take up each micro-batch of line snapshots, then refresh the mart hours it changes.

    The newest copy of a snapshot counts, whenever it comes: its pings replace those of
    earlier copies.  Late pings revise every result they touch: their own rows, the next
    segment of their vehicle, the next headway of their line and the rolling means after
    them.  A repeated micro-batch changes nothing, and one that died is completed.
    """
    store = IncrementalMarts(marts_root, window_s)

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        store.apply(batch.sparkSession, batch)

    query = snapshots.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return _trigger(query, trigger).start()
