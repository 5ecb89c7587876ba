"""Queries over raw responses and topic messages: screening, feeds, topics and catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import fresh_dir, use_utc
from fleetlake.functions.time import local_naive_to_utc
from fleetlake.operators.snapshots import latest_per_key
from fleetlake.schemas import FEEDS, STOP_ENTRY
from fleetlake.sources import responses as resp
from fleetlake.sources import topics
from fleetlake.sources.lake import publish_version, read_latest
from fleetlake.sources.tables import read_table, table_path

# Topic -> (feed, key field) for routing the raw topics.
ROUTES = {
    "transit.positions": ("positions", "cl"),
    "transit.line_positions": ("line_positions", "p"),
    "transit.predictions": ("predictions", "cp"),
    "transit.lines": ("lines", "cl"),
}


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "api_responses")


def _topic_source(spark: SparkSession, tables_dir: str) -> topics.TopicSource:
    use_utc(spark)
    return topics.TopicSource(table_path=table_path(tables_dir, "feed_messages"))


def response_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw response judged accepted or rejected, with one reason when rejected."""
    return resp.screen(_responses(spark, tables_dir)).select(
        "response_id", "feed", "accepted", "reason"
    )


def normalize_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root-array responses flattened to one JSON record per element."""
    return resp.normalize_root(_responses(spark, tables_dir))


def normalize_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed responses flattened to one row per element of their record array."""
    return resp.normalize_keyed(_responses(spark, tables_dir))


def normalize_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Garage payloads flattened along areas then vehicles, with company and area copied."""
    return resp.garage_positions(_responses(spark, tables_dir)).select(
        "response_id", "collected_at", "feed_clock", "company", "area", "vehicle_id", "lat", "lon"
    )


def feed_fleet_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet positions feed: one row per line snapshot, vehicles nested."""
    return resp.fleet_positions(_responses(spark, tables_dir)).drop("element_index")


def feed_line_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of requested lines: one row per vehicle with the requested line id."""
    return resp.line_positions(_responses(spark, tables_dir))


def feed_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival predictions: one row per stop, clock and requested line kept."""
    return resp.predictions(_responses(spark, tables_dir))


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line catalogue feed: one row per search hit."""
    return resp.catalogue(_responses(spark, tables_dir), "lines")


def feed_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop catalogue feed: one row per search hit."""
    return resp.catalogue(_responses(spark, tables_dir), "stops")


def feed_corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corridor catalogue feed: one row per corridor."""
    return resp.catalogue(_responses(spark, tables_dir), "corridors", with_term=False)


def garage_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and distinct vehicles per company and area in each garage snapshot."""
    return resp.garage_fleet(_responses(spark, tables_dir))


def collector_publish(spark: SparkSession, tables_dir: str, sink: topics.TopicSink | None = None) -> DataFrame:
    """Publish every accepted record as one keyless JSON message on its feed's topic.

    Without a sink the messages go to a fresh topic archive under the shared
    folder, which is read back.
    """
    messages = resp.flat_records(_responses(spark, tables_dir))
    if sink is None:
        sink = topics.TopicSink(table_path=fresh_dir(spark, "collector-publish"))
    sink.publish(messages)
    if sink.table_path is None:
        return messages
    return spark.read.parquet(sink.table_path).select(
        "topic", F.col("value").cast("string").alias("value")
    )


def topic_scan(spark: SparkSession, tables_dir: str, topic: str = "transit.positions") -> DataFrame:
    """Bounded scan of one topic from its earliest offset, values as text."""
    return topics.scan_topic(_topic_source(spark, tables_dir).read(spark, [topic]))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions-topic messages decoded under the declared record schema."""
    schema = topics.record_schema("transit.positions")
    msgs = _topic_source(spark, tables_dir).read(spark, ["transit.positions"])
    return topics.decode_messages(msgs, schema).select(
        "offset", "ok", *[f.name for f in schema.fields]
    )


def topic_routing(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Read all feed topics in one scan and land each message in its feed's folder."""
    msgs = _topic_source(spark, tables_dir).read(spark, list(ROUTES))
    routed = topics.route(msgs, ROUTES)
    out = out_root or fresh_dir(spark, "topic-routing")
    routed.write.mode("append").partitionBy("feed").parquet(out)
    return spark.read.parquet(out).select("feed", "offset", "record_key")


def message_encode(spark: SparkSession, tables_dir: str, sink: topics.TopicSink | None = None) -> DataFrame:
    """Line catalogue rows as keyless JSON messages (null fields kept), published to the lines topic."""
    use_utc(spark)
    catalog = read_table(spark, tables_dir, "line_catalog")
    messages = topics.encode_messages(catalog, ["cl", "lc", "lt", "sl", "tl", "tp", "ts"])
    if sink is None:
        sink = topics.TopicSink(table_path=fresh_dir(spark, "message-encode"))
    sink.publish(messages, topic=FEEDS["lines"].topic)
    if sink.table_path is None:
        return messages
    return spark.read.parquet(sink.table_path).select("key", "value")


def silver_lines(messages: DataFrame) -> DataFrame:
    """Line catalogue entries decoded from topic messages, latest per line id."""
    schema = topics.record_schema("transit.lines")
    return latest_lines(topics.decode_messages(messages, schema).where("ok"))


def latest_lines(decoded: DataFrame) -> DataFrame:
    """The latest entry per line id among decoded catalogue records."""
    decoded = decoded.where("cl is not null").withColumn("collected_at", local_naive_to_utc(F.col("data_coleta")))
    kept = latest_per_key(decoded, keys=["cl"], order=["collected_at", "offset"])
    return kept.select("cl", "lc", "lt", "sl", "tl", "tp", "ts", "collected_at")


def refresh_line_catalog(spark: SparkSession, messages: DataFrame, table_root: str) -> DataFrame:
    """Merge decoded catalogue messages into the stored catalogue and publish a new version.

    The newest entry per line id wins, stored or new; rerunning with the same
    messages publishes the same rows.
    """
    return merge_line_catalog(spark, silver_lines(messages), table_root)


def merge_line_catalog(spark: SparkSession, new: DataFrame, table_root: str) -> DataFrame:
    """Merge catalogue entries into the stored catalogue and publish a new version."""
    stored = read_latest(spark, table_root)
    merged = new if stored is None else latest_per_key(
        new.withColumn("_new", F.lit(1)).unionByName(stored.withColumn("_new", F.lit(0))),
        keys=["cl"],
        order=["collected_at", "_new"],
    ).drop("_new")
    folder = publish_version(merged, table_root)
    return spark.read.parquet(folder)


def silver_lines_refresh(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Clean layer for the line catalogue: latest entry per line id, published as a table."""
    msgs = _topic_source(spark, tables_dir).read(spark, ["transit.lines"])
    return refresh_line_catalog(spark, msgs, table_root or fresh_dir(spark, "silver-lines"))


def stop_updates(responses: DataFrame) -> DataFrame:
    """Stop records of accepted search responses with an integer id, newest per stop."""
    hits = resp.catalogue(responses, "stops").withColumn("_rid", F.col("response_id"))
    hits = hits.where(F.col("cp").isNotNull())
    return latest_per_key(hits, keys=["cp"], order=["collected_at", "_rid"]).select(
        "cp", "np", "ed", "py", "px"
    )


def upsert_stops(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored stops replaced by their updates (nulls included); new stops inserted."""
    fields = [f.name for f in STOP_ENTRY.fields]
    fresh = updates.select(*fields).withColumn("source", F.lit("feed"))
    kept = stored.select(*fields).join(updates.select("cp"), "cp", "left_anti").withColumn(
        "source", F.lit("catalog")
    )
    return fresh.unionByName(kept)


def stop_catalog_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the stop catalogue with newer stop records from search responses."""
    use_utc(spark)
    stored = read_table(spark, tables_dir, "stop_catalog")
    merged = upsert_stops(stored, stop_updates(_responses(spark, tables_dir)))
    folder = publish_version(merged, table_root or fresh_dir(spark, "stop-catalog"))
    return spark.read.parquet(folder)

