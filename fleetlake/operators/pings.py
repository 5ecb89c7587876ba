"""Pings: one flat row per reported vehicle, validated and fenced to a region."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import REGION, BoundingBox
from fleetlake.functions.time import parse_event_time
from fleetlake.operators.snapshots import latest_per_key

def _line_attrs() -> list[Column]:
    return [
        F.col("cl").alias("line_id"),
        F.col("c").alias("line_code"),
        F.col("sl").alias("direction"),
        F.col("lt0").alias("origin"),
        F.col("lt1").alias("destination"),
    ]


def _vehicle_fields(v: Column) -> list[Column]:
    return [
        v["p"].alias("vehicle_id"),
        v["a"].alias("accessible"),
        v["ta"].alias("reported"),
        v["py"].alias("lat"),
        v["px"].alias("lon"),
    ]


def explode_pings(snapshots: DataFrame) -> DataFrame:
    """One ping per element of ``vs``, carrying the line's attributes.

    Null or empty arrays give no ping; nothing is parsed or filtered.
    """
    return snapshots.select(
        "msg_offset", "collected_at", *_line_attrs(), F.explode("vs").alias("v")
    ).select(
        "msg_offset",
        "collected_at",
        *_vehicle_fields(F.col("v")),
        "line_id",
        "line_code",
        "direction",
        "origin",
        "destination",
    )


def with_event_time(pings: DataFrame) -> DataFrame:
    """Add ``ts``, the parsed report time, and drop pings whose time does not parse."""
    return pings.withColumn("ts", parse_event_time(F.col("reported"))).where(
        F.col("ts").isNotNull()
    )


def trimmed(snapshots: DataFrame, keep: Callable[[Column], Column], columns: Sequence[str]) -> DataFrame:
    """The given columns, and line attributes and vehicles cut to the vehicles that ``keep`` accepts.

    Attributes are null in records that keep no vehicle.
    """
    vs = F.filter("vs", keep)
    has = F.coalesce(F.array_size(vs), F.lit(0)) > 0
    return snapshots.select(
        *columns,
        *[F.when(has, F.col(c)).alias(c) for c in ("c", "sl", "lt0", "lt1")],
        F.when(has, vs).alias("vs"),
    )


def kept_pings(
    snapshots: DataFrame,
    vehicle_filter: Callable[[Column], Column] | None = None,
    require_time: bool = True,
) -> DataFrame:
    """Pings of the latest copy of each line snapshot, with their parsed time ``ts``.

    A snapshot key ``(cl, collected_at)`` keeps the copy with the greatest
    ``(ingested_at, msg_offset)``; exact copies collapse to one.
    ``vehicle_filter`` is a cheap predicate over one vehicle element (fields
    ``p, a, ta, py, px``).  It trims each record's array *before* the
    deduplication shuffle, so only kept vehicles -- and the line attributes of
    records that still hold one -- cross the exchange.  The arrays are
    exploded after it; with ``require_time`` pings whose time does not parse
    are dropped.
    """
    if vehicle_filter is None:
        slim = snapshots.select("cl", "collected_at", "ingested_at", "msg_offset", "c", "sl", "lt0", "lt1", "vs")
    else:
        slim = trimmed(snapshots, vehicle_filter, ["cl", "collected_at", "ingested_at", "msg_offset"])
    kept = latest_per_key(slim)
    out = kept.select(
        "msg_offset", "collected_at", "ingested_at", *_line_attrs(), F.explode("vs").alias("v")
    ).select(
        "msg_offset",
        "collected_at",
        "ingested_at",
        *_vehicle_fields(F.col("v")),
        "line_id",
        "line_code",
        "direction",
        "origin",
        "destination",
    ).withColumn("ts", parse_event_time(F.col("reported")))
    return out.where(F.col("ts").isNotNull()) if require_time else out


def inside(box: BoundingBox) -> Callable[[Column], Column]:
    """Vehicle-element predicate: a position inside ``box`` (null positions are outside)."""
    return lambda v: box.contains(v["py"], v["px"])


def region_pings(snapshots: DataFrame, box: BoundingBox = REGION) -> DataFrame:
    """Pings of kept snapshots with a valid time inside ``box``; repeats kept."""
    return kept_pings(snapshots, inside(box))


def valid_kept_pings(snapshots: DataFrame) -> DataFrame:
    """Pings of kept snapshots whose report time parses, anywhere in the city."""
    return kept_pings(snapshots)


def stage_count_columns(box: BoundingBox = REGION) -> list[Column]:
    """Aggregates counting records, pings, valid pings and region pings of snapshot rows.

    Pings are counted inside each record's array with higher-order functions,
    so nothing is exploded; the same aggregates serve a query and a job's
    ``observe`` metrics.
    """
    vs = F.coalesce(F.col("vs"), F.array())

    def timed(v: Column) -> Column:
        return parse_event_time(v["ta"]).isNotNull()

    def in_box(v: Column) -> Column:
        # The cheap test first: times are parsed only inside the box.
        return F.coalesce(box.contains(v["py"], v["px"]), F.lit(False)) & timed(v)

    return [
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.array_size(vs)), F.lit(0)).cast("bigint").alias("pings"),
        F.coalesce(F.sum(F.array_size(F.filter(vs, timed))), F.lit(0)).cast("bigint").alias("valid_pings"),
        F.coalesce(F.sum(F.array_size(F.filter(vs, in_box))), F.lit(0)).cast("bigint").alias("region_pings"),
    ]


def count_stages(snapshots: DataFrame, box: BoundingBox = REGION) -> DataFrame:
    """One row: records, pings, valid pings and region pings, counted in one pass."""
    return snapshots.agg(*stage_count_columns(box))
