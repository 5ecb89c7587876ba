"""Parquet lake storage: partitioned appends and reads, partition overwrites and mart versions.

Layers live in folders on any Hadoop-compatible store.  Raw and clean tables
are partitioned by date and hour (``part_date`` ``yyyy-MM-dd``, ``part_hour``
``HH``, both text).  Marts and catalogues are published as immutable versions:
each refresh writes a new folder and readers take the newest complete one, so
nobody ever reads a half-written table and nothing reads and overwrites the
same path.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from fleetlake.functions.time import partition_date, partition_hour

PARTITION_COLUMNS = ("part_date", "part_hour")
_VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete tables (those with Spark's commit marker) in the folder ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def stored_partitions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """The (date, hour) partitions of the table at ``path``, from its folder names."""
    fs, p = _fs(spark, f"{path}/part_date=*/part_hour=*")
    folders = [s.getPath() for s in fs.globStatus(p) or []]
    return [(f.getParent().getName().partition("=")[2], f.getName().partition("=")[2]) for f in folders]


def folder_files(spark: SparkSession, path: str) -> set[str]:
    """Paths of all data files in the date and hour folders at ``path``."""
    fs, p = _fs(spark, f"{path}/part_date=*/part_hour=*/*.parquet")
    return {s.getPath().toString() for s in fs.globStatus(p) or []}


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored in a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder or file that the calling job has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_stored(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing is stored there.

    A path that exists but cannot be read raises: a broken table must never be
    mistaken for an empty one.
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    df.schema  # resolve now, so an unreadable table fails here
    return df


def in_partitions(values: Iterable[tuple[str | None, str | None]]) -> Column:
    """Predicate that selects the given (date, hour) partitions, missing values included."""
    wanted = [f"{day or ''} {hour or ''}" for day, hour in values]
    # Readers that infer types see the date as a date and the hour as a number.
    day, hour = F.col("part_date").cast("string"), F.lpad(F.col("part_hour").cast("string"), 2, "0")
    return F.concat(F.coalesce(day, F.lit("")), F.lit(" "), F.coalesce(hour, F.lit(""))).isin(wanted)


def since_last_commit(spark: SparkSession, raw: DataFrame, ledger: str) -> DataFrame:
    """Raw rows that no committed merge has taken up, whichever run landed them.

    ``ledger`` holds the ingestion time up to which each finished merge read.  Rows of that
    very instant are returned again; merges by key add nothing for them.
    """
    committed = read_stored(spark, ledger)
    last = None if committed is None else committed.agg(F.max("merged_until")).first()[0]
    if last is None:
        return raw
    at = F.lit(last).cast("timestamp")
    day, hour = partition_date(at), partition_hour(at)
    recent = (F.col("part_date") > day) | ((F.col("part_date") == day) & (F.col("part_hour") >= hour))
    return raw.where(recent & (F.col("ingested_at") >= at))


def commit_merge(spark: SparkSession, ledger: str, until: datetime) -> None:
    """Record that everything ingested up to ``until`` is merged."""
    done = spark.range(1).select(F.lit(until).cast("timestamp").alias("merged_until"))
    done.write.mode("append").parquet(ledger)


def append_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> bool:
    """Append ``df`` to a partitioned folder; an empty batch writes nothing.

    The rows are computed once, for the test and the write.  Returns whether
    anything was written.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if df.isEmpty():
            return False
        df.write.mode("append").partitionBy(*partition_by).parquet(path)
        return True
    finally:
        df.unpersist()


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS
) -> None:
    """Rewrite only the partitions that ``df`` touches; the others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def hour_partitions(start: datetime, end: datetime) -> list[tuple[str, str]]:
    """The (date, hour) partition values of every hour overlapping ``[start, end)``."""
    values = []
    t = start.replace(minute=0, second=0, microsecond=0)
    while t < end:
        values.append((t.strftime("%Y-%m-%d"), t.strftime("%H")))
        t += timedelta(hours=1)
    return values


def read_partitioned(
    spark: SparkSession,
    path: str,
    data_schema: StructType | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    time_col: str | None = None,
) -> DataFrame:
    """Read a date/hour partitioned table, partition values kept as text.

    With a ``data_schema`` the table is read under it (partition columns as
    strings); without one, partition discovery runs with type inference off.
    With ``start`` and ``end`` (UTC, end excluded) only the partitions of that
    range are listed and read, and rows of ``time_col`` are cut to the range.
    """
    if data_schema is None:
        df = _read_text_partitions(spark, path)
    else:
        schema = StructType(
            [f for f in data_schema.fields if f.name not in PARTITION_COLUMNS]
            + [StructField(c, StringType(), True) for c in PARTITION_COLUMNS]
        )
        df = spark.read.option("basePath", path).schema(schema).parquet(path)
    if start is not None and end is not None:
        df = df.where(in_partitions(hour_partitions(start, end)))
        if time_col is not None:
            df = df.where((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end)))
    return df


def _read_text_partitions(spark: SparkSession, path: str, **options: str) -> DataFrame:
    previous = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = spark.read.options(**options).parquet(path)
        df.schema
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", previous)
    return df


def merged_schema(known: StructType, added: StructType) -> StructType:
    """The columns of ``known`` followed by those that only ``added`` has, nested ones alike.

    A column that has another type in ``added`` raises: no reader could read both.
    """
    fields = {f.name: f for f in known.fields}
    for f in added.fields:
        old = fields.get(f.name)
        fields[f.name] = StructField(f.name, f.dataType if old is None else _merged_type(old.dataType, f.dataType, f.name))
    return StructType(list(fields.values()))


def _merged_type(known: DataType, added: DataType, name: str) -> DataType:
    if isinstance(known, StructType) and isinstance(added, StructType):
        return merged_schema(known, added)
    if isinstance(known, ArrayType) and isinstance(added, ArrayType):
        return ArrayType(_merged_type(known.elementType, added.elementType, name))
    if known.simpleString() != added.simpleString():
        raise ValueError(f"column {name} is stored as {known.simpleString()}, not {added.simpleString()}")
    return known


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema kept beside the table at ``path``, or None when none is kept."""
    kept = read_stored(spark, f"{path}/_schema", "columns string, added_at timestamp")
    if kept is None:
        return None
    parts = [StructType.fromJson(json.loads(r["columns"])) for r in kept.orderBy("added_at", "columns").collect()]
    return reduce(merged_schema, parts, StructType())


def append_evolving(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to a table that may gain columns, and keep the table's schema beside it.

    The schema is written before the rows and only when it grows, as one more entry: writers
    that add columns at the same time don't lose each other's.  A table that had no schema
    beside it gets one from its files, once.
    """
    spark = df.sparkSession
    kept = stored_schema(spark, path)
    known = kept or StructType()
    if kept is None and path_exists(spark, path):
        known = _read_text_partitions(spark, path, mergeSchema="true").schema
    wanted = merged_schema(known, df.schema)
    if kept is None or wanted.simpleString() != kept.simpleString():
        entry = spark.range(1).select(F.lit(wanted.json()).alias("columns"), F.current_timestamp().alias("added_at"))
        entry.write.mode("append").parquet(f"{path}/_schema")
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose files gained columns over time; older files give nulls.

    With a schema kept beside the table no file is opened to plan the read; without one the
    footers of all files are merged.
    """
    schema = stored_schema(spark, path)
    if schema is None:
        return spark.read.option("mergeSchema", "true").parquet(path)
    return spark.read.schema(schema).parquet(path)


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its folder.

    The version becomes visible to ``read_latest`` once Spark's commit marker
    is written, so readers see the old rows or the new ones, never a mix.
    """
    version = f"{root.rstrip('/')}/{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version at ``root``, or None."""
    if not path_exists(spark, root):
        return None
    fs, p = _fs(spark, root)
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if not name.startswith(_VERSION_PREFIX):
            continue
        folder = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of the table at ``root``, or None when there is none."""
    folder = latest_version(spark, root)
    return None if folder is None else spark.read.parquet(folder)


class Versions:
    """Table versions published by one run, which removes those that it has replaced itself.

    Versions of other runs are never touched: another process may still read them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, list[str]] = {}

    def publish(self, df: DataFrame, root: str) -> str:
        """Write ``df`` as a new version of the table at ``root``; returns its folder."""
        folder = publish_version(df, root)
        self._folders.setdefault(root, []).append(folder)
        return folder

    def remove_replaced(self, keep: int = 1) -> int:
        """Remove all but the newest ``keep`` versions of each table; returns how many went.

        Readers that have opened a version need it until they finish; ``keep`` leaves them time.
        """
        removed = 0
        for folders in self._folders.values():
            while len(folders) > max(keep, 1):
                fs, p = _fs(self._spark, folders.pop(0))
                removed += bool(fs.delete(p, True))
        return removed


def publish_mart(
    spark: SparkSession, df: DataFrame, root: str, name: str, versions: Versions | None = None
) -> DataFrame:
    """Publish a mart as a new version and expose it to SQL as view ``name``."""
    folder = (versions or Versions(spark)).publish(df, f"{root.rstrip('/')}/{name}")
    published = spark.read.parquet(folder)
    published.createOrReplaceTempView(name)
    return published


def ingestion_instant() -> datetime:
    """One ingestion time for a whole run, taken once on the driver (aware, UTC)."""
    return datetime.now(timezone.utc)
