"""The current position of every vehicle, merged from reports in any order.

The fleet table has one row per vehicle: ``at``, its latest report, and ``on_line``, the
latest one that names a line.  Both are maxima, so late, repeated and reordered reports
give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import parse_event_time
from fleetlake.sources.topics import decode_messages, record_schema

FLEET_TOPIC, LINE_TOPIC = "transit.positions", "transit.line_positions"


def _reports(vehicle: str, line: Column) -> list[Column]:
    v = F.col(vehicle)
    return [v["p"].alias("vehicle_id"), parse_event_time(v["ta"]).alias("ts"), v["py"].alias("lat"),
            v["px"].alias("lon"), v["a"].alias("accessible"), line.alias("line_id")]


def vehicle_reports(messages: DataFrame) -> DataFrame:
    """Usable reports in the messages of both position topics: a vehicle, a time and a real position.

    Messages about one requested line don't say which; their ``line_id`` is null.
    """
    fleet = decode_messages(messages.where(F.col("topic") == FLEET_TOPIC), record_schema(FLEET_TOPIC))
    by_line = decode_messages(messages.where(F.col("topic") == LINE_TOPIC), record_schema(LINE_TOPIC))
    listed = fleet.select("cl", F.explode("vs").alias("v")).select(*_reports("v", F.col("cl")))
    single = by_line.select(F.struct("p", "ta", "py", "px", "a").alias("v")).select(*_reports("v", F.lit(None).cast("bigint")))
    complete = F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return listed.unionByName(single).where(complete & ~((F.col("lat") == 0.0) & (F.col("lon") == 0.0)))


def latest_positions(reports: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The fleet table after ``reports``, starting from the ``known`` one."""
    on_line = F.when(F.col("line_id").isNotNull(), F.struct("ts", "line_id"))
    rows = reports.select("vehicle_id", F.struct("ts", "lat", "lon", "accessible").alias("at"), on_line.alias("on_line"))
    if known is not None:
        rows = rows.unionByName(known)
    return rows.groupBy("vehicle_id").agg(F.max("at").alias("at"), F.max("on_line").alias("on_line"))


def as_map(fleet: DataFrame) -> DataFrame:
    """One flat row per vehicle: ``vehicle_id``, ``ts``, ``lat``, ``lon``, ``accessible``, ``line_id``."""
    return fleet.select("vehicle_id", "at.*", F.col("on_line.line_id").alias("line_id"))
