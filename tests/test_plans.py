"""Physical plans: no Python in the mart plans, partition pruning, pruned scans, bounded windows."""

from fleetlake.operators import pings
from fleetlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_scan_reads_only_needed_columns(spark, tables):
    snaps = read_table(spark, tables, "position_snapshots")
    plan = _plan(pings.region_pings(snaps).select("ts", "vehicle_id"))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "hr:" not in scan and "qv:" not in scan


def test_partitioned_read_prunes_partitions(spark, tables, tmp_path):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from fleetlake.functions.time import partition_date, partition_hour
    from fleetlake.sources import lake

    snaps = read_table(spark, tables, "position_snapshots").select("msg_offset", "collected_at")
    path = str(tmp_path / "by_hour")
    lake.append_partitioned(
        snaps.withColumn("part_date", partition_date(F.col("collected_at"))).withColumn(
            "part_hour", partition_hour(F.col("collected_at"))
        ),
        path,
    )
    start = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
    end = datetime(2026, 3, 2, 14, tzinfo=timezone.utc)
    df = lake.read_partitioned(spark, path, snaps.schema, start, end, "collected_at")
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    metrics = scan.metrics()
    assert metrics.apply("numFiles").value() == 2
    assert "part_hour" in scan.toString()


def test_tuning_sizes_partitions_from_input(spark, tables):
    from fleetlake.config import input_bytes, tune_for_input
    from fleetlake.sources.tables import table_path

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        size = input_bytes(spark, table_path(tables, "position_snapshots"))
        assert size > 0
        n = tune_for_input(spark, size * 10_000)
        assert n == int(spark.conf.get("spark.sql.shuffle.partitions")) and n > 100
        assert tune_for_input(spark, 1) == 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_snapshot_dedup_trims_and_limits_before_the_shuffle(spark, tables):
    snaps = read_table(spark, tables, "position_snapshots")
    plan = _plan(pings.region_pings(snaps))
    lines = plan.splitlines()
    exchange = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning(cl" in l)
    below = "\n".join(lines[exchange:])
    assert "WindowGroupLimit" in below and "Partial" in below
    assert "filter(" in below  # the vehicle array is trimmed on the map side


def test_one_hot_key_is_spread_over_many_tasks(spark):
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    from fleetlake.operators.sequence import with_previous

    base = datetime(2026, 3, 2, 0, 0)
    # Made-up reports: one key holds 90% of the rows over ten hours.
    rows = [("hot" if i % 10 else f"k{i}", base + timedelta(seconds=7 * i), float(i)) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    linked = with_previous(df, ["k"], ["ts"], {"prev_v": "v"}, bucket_s=3600)
    tasks = linked.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
    assert linked.where("k = 'hot' AND prev_v IS NULL").count() == 1
