"""Watch lists: text files naming the lines to follow, one key per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_watchlist_text(spark: SparkSession, path: str) -> DataFrame:
    """Read watch-list text files as rows of ``(file, text)``; ``file`` is the base name."""
    return spark.read.text(path).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file"),
        F.col("value").alias("text"),
    )


def watchlist_keys(rows: DataFrame, file: str | None = None) -> DataFrame:
    """Clean keys ``(file, key)`` from raw watch-list lines.

    Carriage returns are removed and outer white space trimmed; empty lines and
    lines starting with ``#`` are skipped; repeats are dropped.  Case is kept,
    and a placeholder such as ``<line>`` is a key like any other.
    """
    if file is not None:
        rows = rows.where(F.col("file") == file)
    key = F.regexp_replace(F.regexp_replace(F.col("text"), "\r", ""), r"^\s+|\s+$", "")
    return (
        rows.select("file", key.alias("key"))
        .where((F.col("key") != "") & ~F.col("key").startswith("#"))
        .distinct()
    )
