"""The six fleet marts, all computed from one set of region pings.

"Line" means ``(line_id, line_code, direction)``.  Rules kept on purpose:
segments link a vehicle's consecutive region pings whatever the gap or line;
zero elapsed time gives a null speed; rolling frames are ``[t - 300 s, t]``
closed at both ends; line means weight segments, not vehicles; headway is the
gap between reports, not passages; density and accessibility group by exact
instant; repeated pings are not removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell, haversine_m
from fleetlake.functions.time import elapsed_seconds
from fleetlake.operators.sequence import (
    DEFAULT_BUCKET_S,
    with_previous,
    with_trailing_mean,
)

LINE = ["line_id", "line_code", "direction"]
POSITION_COLUMNS = [
    "ts",
    "vehicle_id",
    "lat",
    "lon",
    "accessible",
    "line_id",
    "line_code",
    "direction",
    "origin",
    "destination",
]
MARTS = (
    "region_positions",
    "vehicle_speed",
    "line_speed",
    "headway",
    "grid_density",
    "accessibility_share",
)


def region_positions(pings: DataFrame) -> DataFrame:
    """Positions mart: one row per region ping, with its line attributes."""
    return pings.select(*POSITION_COLUMNS)


def segments(pings: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Distance, elapsed time and speed between each vehicle's consecutive pings.

    A vehicle's pings (null ids form one vehicle) are ordered by time, position
    and line; every ping after the first gives one segment, which belongs to the
    later ping's line.  Speed is null unless time advanced.
    """
    order = ["ts", "lat", "lon", *LINE]
    linked = with_previous(
        pings.select("ts", "vehicle_id", "lat", "lon", *LINE),
        keys=["vehicle_id"],
        order=order,
        carry={"prev_ts": "ts", "prev_lat": "lat", "prev_lon": "lon"},
        bucket_s=bucket_s,
    ).where(F.col("prev_ts").isNotNull())
    dist = haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    elapsed = elapsed_seconds(F.col("ts"), F.col("prev_ts"))
    return linked.select(
        "ts",
        "vehicle_id",
        *LINE,
        "prev_ts",
        dist.alias("dist_m"),
        elapsed.alias("elapsed_s"),
    ).withColumn(
        "speed_kmh",
        F.when(F.col("elapsed_s") > 0, F.col("dist_m") / F.col("elapsed_s") * 3.6),
    )


def vehicle_speed(
    segs: DataFrame, window_s: int = 300, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Vehicle speed mart: each segment with the trailing mean on its vehicle and line."""
    return with_trailing_mean(
        segs.select("ts", "vehicle_id", *LINE, "speed_kmh"),
        keys=["vehicle_id", *LINE],
        time_col="ts",
        value_col="speed_kmh",
        out="rolling_kmh",
        lookback_s=window_s,
        bucket_s=bucket_s,
    ).select("ts", "vehicle_id", *LINE, "speed_kmh", "rolling_kmh")


def line_speed(
    segs: DataFrame, window_s: int = 300, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Line speed mart: mean instant speed and mean trailing speed per line and instant.

    Both average segments, not vehicles.  Segments are summed per line and second first, so the
    window sees at most one row a second, however many vehicles a line has.
    """
    seconds = segs.groupBy("ts", *LINE).agg(F.sum("speed_kmh").alias("_sum"), F.count("speed_kmh").alias("_count"))
    return with_trailing_mean(
        seconds,
        keys=LINE,
        time_col="ts",
        value_col="_sum",
        out="rolling_kmh",
        lookback_s=window_s,
        bucket_s=bucket_s,
        count_col="_count",
    ).select("ts", *LINE, (F.col("_sum") / F.nullif(F.col("_count"), F.lit(0))).alias("mean_kmh"), "rolling_kmh")


def line_predecessors(pings: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Each ping with the report just before it on its line.

    A line's pings are ordered by time, then vehicle id (nulls first), then
    position so that ties are settled the same way every run.
    """
    return with_previous(
        pings.select("ts", "vehicle_id", "lat", "lon", *LINE),
        keys=LINE,
        order=["ts", "vehicle_id", "lat", "lon"],
        carry={
            "prev_vehicle_id": "vehicle_id",
            "prev_ts": "ts",
            "prev_lat": "lat",
            "prev_lon": "lon",
        },
        bucket_s=bucket_s,
    )


def headway_pairs(pings: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Reports whose line predecessor came from another (non-null) vehicle."""
    return (
        line_predecessors(pings, bucket_s)
        .where(F.col("prev_vehicle_id").isNotNull() & (F.col("vehicle_id") != F.col("prev_vehicle_id")))
        .withColumn("headway_s", elapsed_seconds(F.col("ts"), F.col("prev_ts")))
    )


def headway(pings: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Approximate headway mart: seconds since the line's previous report by another vehicle."""
    return headway_pairs(pings, bucket_s).select(
        "ts", "vehicle_id", *LINE, "prev_vehicle_id", "prev_ts", "headway_s"
    )


def grid_density(pings: DataFrame, decimals: int = 3) -> DataFrame:
    """Density mart: pings per grid cell and exact instant."""
    return (
        pings.groupBy(
            "ts",
            grid_cell(F.col("lat"), decimals).alias("cell_lat"),
            grid_cell(F.col("lon"), decimals).alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("ping_count"))
    )


def accessibility_share(pings: DataFrame) -> DataFrame:
    """Accessibility mart: percent of accessible pings and distinct active vehicles per instant.

    Null and false count as not accessible; repeats count each time in the
    share and once in the fleet.
    """
    return pings.groupBy("ts").agg(
        (F.lit(100.0) * F.count_if(F.col("accessible") == F.lit(True)) / F.count(F.lit(1))).alias(
            "pct_accessible"
        ),
        F.count_distinct("vehicle_id").alias("active_fleet"),
    )


def all_marts(pings: DataFrame, window_s: int = 300, bucket_s: int = DEFAULT_BUCKET_S) -> dict[str, DataFrame]:
    """The six marts over one set of region pings, keyed by mart name."""
    segs = segments(pings, bucket_s)
    return {
        "region_positions": region_positions(pings),
        "vehicle_speed": vehicle_speed(segs, window_s, bucket_s),
        "line_speed": line_speed(segs, window_s, bucket_s),
        "headway": headway(pings, bucket_s),
        "grid_density": grid_density(pings),
        "accessibility_share": accessibility_share(pings),
    }
