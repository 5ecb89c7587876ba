"""Merging the small files of finished hours, while readers keep getting the same rows.

Frequent ingestion leaves a few small files per run in every hour partition.  Compaction
writes the rows of finished hours to a new folder inside the table, ``_merged/<name>``, which
counts once Spark's commit marker is in it: from then on readers take those hours from there.
A compaction that died leaves a folder without a marker, which nobody reads, and the next one
does its work.  The small files can go once no reader has them open any more.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.lake import (
    PARTITION_COLUMNS,
    folder_bytes,
    folder_files,
    in_partitions,
    remove_folder,
    stored_partitions,
    subfolders,
)

FILE_BYTES = 128 * 1024 * 1024


class HourlyTable:
    """A table partitioned by date and hour that is appended to often and compacted now and then.

    ``remove_merged`` removes only small files that this object has appended itself.  Those of
    other processes stay where they are, unread.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._own: set[str] = set()

    def append(self, rows: DataFrame) -> None:
        """Add rows that carry ``part_date`` and ``part_hour``; one writer at a time."""
        before = folder_files(self._spark, self.path)
        rows.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(self.path)
        self._own |= folder_files(self._spark, self.path) - before

    def _merged(self) -> dict[tuple[str, str], str]:
        """The folder from which each compacted hour is read."""
        root = f"{self.path}/_merged"
        return {hour: f"{root}/{name}" for name in subfolders(self._spark, root) for hour in stored_partitions(self._spark, f"{root}/{name}")}

    def read(self) -> DataFrame:
        """All rows, each once: compacted hours from their merged files, the others as appended."""
        merged = self._merged()
        small = [hour for hour in stored_partitions(self._spark, self.path) if hour not in merged]
        # Folders are named one by one, so hours already merged are not even listed.
        groups = [[f"{self.path}/part_date={d}/part_hour={h}" for d, h in small]] if small else []
        bases = [self.path] * len(groups)
        for folder in sorted(set(merged.values())):
            groups.append([f"{folder}/part_date={d}/part_hour={h}" for (d, h), at in merged.items() if at == folder])
            bases.append(folder)
        if not groups:
            raise FileNotFoundError(self.path)
        parts = [
            self._spark.read.option("basePath", base).parquet(*paths).withColumns(
                {"part_date": F.col("part_date").cast("string"), "part_hour": F.lpad(F.col("part_hour").cast("string"), 2, "0")}
            )
            for base, paths in zip(bases, groups)
        ]
        table = parts[0]
        for part in parts[1:]:
            table = table.unionByName(part, allowMissingColumns=True)
        return table

    def compact(self, open_from: datetime) -> int:
        """Merge every hour before ``open_from`` (UTC) that is not merged yet; returns how many.

        An hour gets one file, or one per started 128 MB.
        """
        limit = (open_from.strftime("%Y-%m-%d"), open_from.strftime("%H"))
        merged = self._merged()
        hours = [hour for hour in stored_partitions(self._spark, self.path) if hour < limit and hour not in merged]
        if hours:
            counts = [-(-folder_bytes(self._spark, self._folder(hour)) // FILE_BYTES) for hour in hours]
            first = [0, *accumulate(counts)]
            files = self._spark.createDataFrame(
                [(*hour, n, at) for hour, n, at in zip(hours, counts, first)], "part_date string, part_hour string, _files int, _first int"
            )
            rows = self.read().where(in_partitions(hours)).join(F.broadcast(files), list(PARTITION_COLUMNS))
            file = (F.col("_first") + F.floor(F.rand(5) * F.col("_files"))).cast("int")  # one task each
            merged_rows = rows.repartitionById(first[-1], file).drop("_files", "_first")
            merged_rows.write.partitionBy(*PARTITION_COLUMNS).parquet(f"{self.path}/_merged/{uuid.uuid4().hex}")
        return len(hours)

    def remove_merged(self) -> int:
        """Remove the small files appended by this object whose hours are merged; returns how many.

        For a time when no reader that began before the last compaction is still at work.
        """
        folders = {f"part_date={d}/part_hour={h}" for d, h in self._merged()}
        replaced = {f for f in self._own if "/".join(f.split("/")[-3:-1]) in folders}
        for file in replaced:
            remove_folder(self._spark, file)
        self._own -= replaced
        return len(replaced)

    def _folder(self, hour: tuple[str, str]) -> str:
        return f"{self.path}/part_date={hour[0]}/part_hour={hour[1]}"
