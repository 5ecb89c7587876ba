"""Contiguous shards of nearly equal size in bytes.

Documents keep their order by id.  Their sizes are laid end to end; a document goes to
the shard in whose equal part of that line its middle lies.  The global position of a
document is the total of the parts of the table before its own (one number per part) plus
the running total inside the part, so no task ever sees more than its part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored

_ROWS_PER_PART = 50_000


def shard_by_size(docs: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """Assign every document to one of ``shards`` contiguous shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32``, ``shard`` and ``slot``, the gapless position in the shard.  A null text has no
    bytes and the checksum of an empty one.  Rows without an id come first; rows that
    share an id are ordered by content, and equal rows are interchangeable.  Columns
    besides ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = stored(
        docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32")),
        "sizes",
    )
    order = ["doc_id", "text_crc32", "size", "tie"]
    parts = max(1, -(-sizes.count() // _ROWS_PER_PART))
    ranged = stored(
        # the random last key lets even a huge run of equal rows spread over parts
        sizes.withColumn("tie", F.rand(7)).repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()),
        "sized-parts",
    )
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    placed = (
        ranged.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row", F.row_number().over(inside))
        .join(F.broadcast(starts), "part")
        .withColumn("row", F.col("row") + F.col("rows_before"))
        .withColumn("middle", F.col("bytes_before") + F.col("end") - F.col("size") / 2)
        .withColumn("shard", F.least(F.floor(F.col("middle") * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", "row")
    )
    placed = stored(placed, "placed")
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).cast("long").alias("slot")
    )
