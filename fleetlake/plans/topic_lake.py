"""The main flow in one job: feed topics through the raw and clean layers to the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from fleetlake.config import fresh_dir, use_utc
from fleetlake.functions.time import local_naive_to_utc, partition_date, partition_hour
from fleetlake.operators.marts import MARTS
from fleetlake.operators.snapshots import latest_per_key
from fleetlake.plans import feeds, layers
from fleetlake.schemas import COLLECTED_AT_FIELD, PREDICTION_STOP, TOPIC_FEEDS
from fleetlake.sources import topics
from fleetlake.sources.lake import commit_merge, path_exists, read_latest, read_stored, since_last_commit
from fleetlake.sources.tables import table_path
from fleetlake.streaming.incremental import IncrementalMarts

# Clean predictions as the topic carries them: one record per stop and collection time.
STOP_PREDICTIONS_SCHEMA = StructType(
    [
        *PREDICTION_STOP.fields,
        StructField("collected_at", TimestampType(), True),
        StructField("ingested_at", TimestampType(), True),
        StructField("part_date", StringType(), True),
        StructField("part_hour", StringType(), True),
    ]
)
# Among records with one key the one sent last wins.
SENT_LAST = ("offset", "partition")


def clean_stop_predictions(raw: DataFrame) -> DataFrame:
    """One prediction record per stop and collection time."""
    return latest_per_key(raw, keys=["cp", "collected_at"], order=list(SENT_LAST)).withColumns(
        {"part_date": partition_date(F.col("collected_at")), "part_hour": partition_hour(F.col("collected_at"))}
    )


def run_topic_lake(
    spark: SparkSession, source: topics.TopicSource, lake_root: str, landed: Sequence[str] = ()
) -> dict[str, int]:
    """Take new messages of every feed topic to the marts; returns the rows of each stored table.

    ``landed`` names folders in which continuous ingestion keeps messages; they are taken up
    first.  Raw records are stored once per offset, by topic, ingestion date and hour, and
    rejected values apart.  The clean tables and the marts then take up every raw record that no
    finished merge has read, so a run completes what a failed one left.  Of the marts only the
    hours that these records change are rewritten, so a run costs what is new and not what
    is stored.  Each mart is readable by SQL under its name.
    """
    use_utc(spark)
    raw_root, clean = f"{lake_root}/raw", f"{lake_root}/clean"
    for messages in (*map(topics.LandedMessages, landed), source):
        layers.run_bronze(spark, messages, raw_root)
    stored = {feed: read_stored(spark, f"{raw_root}/{feed}") for feed in TOPIC_FEEDS.values()}
    raw = {feed: df for feed, df in stored.items() if df is not None}
    until = [df.agg(F.max("ingested_at")).first()[0] for df in raw.values()]
    merged = f"{clean}/_merged"
    fresh = {
        feed: since_last_commit(spark, df, merged).withColumn("collected_at", local_naive_to_utc(F.col(COLLECTED_AT_FIELD)))
        for feed, df in raw.items()
    }
    store = IncrementalMarts(f"{lake_root}/gold", order=SENT_LAST)
    if "positions" in fresh:
        snapshots = layers.clean_positions(fresh["positions"], order=SENT_LAST)
        layers.merge_into_clean(spark, snapshots, f"{clean}/positions", layers.CLEAN_POSITIONS_SCHEMA)
        store.apply(spark, fresh["positions"])
    if "predictions" in fresh:
        predictions = clean_stop_predictions(fresh["predictions"])
        layers.merge_into_clean(
            spark, predictions, f"{clean}/predictions", STOP_PREDICTIONS_SCHEMA, keys=("cp", "collected_at")
        )
    if "lines" in fresh:
        feeds.merge_line_catalog(spark, feeds.latest_lines(fresh["lines"]), f"{clean}/lines")
    if until:
        commit_merge(spark, merged, max(until))

    def rows(df: DataFrame | None) -> int:
        return 0 if df is None else df.count()

    def table(name: str, schema: StructType) -> DataFrame:
        path = f"{clean}/{name}"
        return layers.read_clean(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)

    current = {name: store.read_mart(spark, name) for name in MARTS}
    for name, mart in current.items():
        if mart is not None:
            mart.createOrReplaceTempView(name)
    return {
        "raw": sum(map(rows, raw.values())),
        "clean_positions": rows(table("positions", layers.CLEAN_POSITIONS_SCHEMA)),
        "clean_predictions": rows(table("predictions", STOP_PREDICTIONS_SCHEMA)),
        "clean_lines": rows(read_latest(spark, f"{clean}/lines")),
        **{name: rows(mart) for name, mart in current.items()},
    }


def topic_lake_refresh(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """From the archived feed topics to the six marts; one row per stored table with its rows."""
    source = topics.TopicSource(table_path=table_path(tables_dir, "feed_messages"))
    counts = run_topic_lake(spark, source, lake_root or fresh_dir(spark, "topic-lake"))
    return spark.createDataFrame(list(counts.items()), "stage string, rows bigint")
