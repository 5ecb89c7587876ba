"""Session settings and shared storage locations.

The caller owns the ``SparkSession``.  Jobs only pin what their results depend on
(the UTC session zone) and find scratch and output space under the shared folder
named by ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone: timestamps are UTC instants throughout the lake."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh folder of its own (a single machine is then the
    whole cluster); a cluster session without it is a configuration error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isEmpty():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="fleetlake-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/fleetlake-runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored_for_run(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows of ``df`` from a table in the shared folder that lasts as long as the block.

    Later steps see the same rows whatever they write, and a lost executor costs a reread.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Bytes stored under the given paths (from the file system's content summary)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return total


def tune_for_input(
    spark: SparkSession,
    stored_bytes: int,
    partition_bytes: int = 256 * 1024 * 1024,
    expansion: float = 4.0,
) -> int:
    """Size shuffles for an input of ``stored_bytes`` compressed Parquet; returns the partition count.

    Nested snapshot arrays grow about ``expansion`` times once exploded and
    decompressed, so the shuffle partition count aims at ``partition_bytes``
    of expanded rows per task (never fewer than two per core).  Adaptive
    execution coalesces small partitions, splits skewed join partitions and
    re-plans joins from measured sizes; scan splits stay at 128 MB.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = max(2 * cores, int(stored_bytes * expansion / partition_bytes) + 1)
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return partitions
