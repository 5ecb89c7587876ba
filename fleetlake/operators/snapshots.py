"""Line snapshots: readable columns, latest copy per key and keyed merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A line snapshot is identified by its line id and collection time; a null line
# id is a key value of its own.
SNAPSHOT_KEY = ("cl", "collected_at")
# Among copies of one key, the latest ingestion wins, then the greatest offset.
LATEST_ORDER = ("ingested_at", "msg_offset")


def explode_lines(snapshots: DataFrame) -> DataFrame:
    """One row per raw fleet record with readable names; nothing is filtered.

    Null or empty vehicle arrays stay as rows; text is copied unchanged.
    """
    return snapshots.select(
        F.col("cl").alias("line_id"),
        F.col("c").alias("line_code"),
        F.col("lt0").alias("origin"),
        F.col("lt1").alias("destination"),
        F.col("sl").alias("direction"),
        F.col("qv").alias("vehicle_count"),
        F.col("vs").alias("vehicles"),
        "collected_at",
        "ingested_at",
        "msg_offset",
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEY,
    order: Sequence[str] = LATEST_ORDER,
) -> DataFrame:
    """Keep one row per key: the greatest ``order`` values (nulls last).

    Null key values group together.  ``row_number() == 1`` lets Spark insert a
    partial top-1 before the shuffle, so copies are pruned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def snapshot_key(keys: Sequence[str] = SNAPSHOT_KEY) -> Column:
    """The key as one struct column; struct equality treats nulls as equal."""
    return F.struct(*[F.col(k) for k in keys])


def merge_by_key(
    new: DataFrame,
    stored: DataFrame | None,
    keys: Sequence[str],
) -> DataFrame:
    """Rows to append so that the stored table holds one row per key.

    Stored rows win: only keys absent from ``stored`` are returned.  Key
    equality is null-safe.  With no stored table every new row is returned.
    Appending the result and merging the same batch again returns nothing, so a
    batch that is replayed changes nothing.
    """
    if stored is None:
        return new
    k = snapshot_key(keys)
    existing = stored.select(k.alias("_merge_key")).distinct()
    return (
        new.withColumn("_merge_key", k)
        .join(existing, "_merge_key", "left_anti")
        .drop("_merge_key")
    )
