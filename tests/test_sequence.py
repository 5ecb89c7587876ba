"""Bucketed sequence helpers equal plain per-key windows, whatever the bucket size."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators.sequence import with_last_marked, with_previous, with_trailing_mean
from tests.compare import assert_same_rows

BASE = datetime(2026, 3, 2, 23, 50)


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rnd.choice(["a", "b", None, "c"])  # one key of four holds most rows below
        if rnd.random() < 0.5:
            key = "a"
        t = BASE + timedelta(seconds=rnd.choice([0, 1, 59, 60, 299, 300, 301, 900, 3599, 3600, 3601, 7300]) + rnd.randint(0, 4000))
        value = rnd.choice([None, rnd.uniform(0, 60)])
        mark = rnd.random() < 0.2
        rows.append((key, t, rnd.randint(0, 3), value, mark))
    return rows


SCHEMA = "k string, ts timestamp, sub int, v double, m boolean"


@pytest.mark.parametrize("seed,bucket", [(1, 60), (2, 300), (3, 3600), (4, 7), (5, 86400)])
def test_with_previous_equals_plain_lag(spark, seed, bucket):
    df = spark.createDataFrame(_rows(seed), SCHEMA).dropDuplicates(["k", "ts", "sub"])
    got = with_previous(df, ["k"], ["ts", "sub"], {"prev_ts": "ts", "prev_v": "v"}, bucket_s=bucket)
    w = Window.partitionBy("k").orderBy("ts", "sub")
    want = df.withColumn("prev_ts", F.lag("ts").over(w)).withColumn("prev_v", F.lag("v").over(w))
    cols = ["k", "ts", "sub", "v", "m", "prev_ts", "prev_v"]
    assert_same_rows(got.select(cols).toPandas(), want.select(cols).toPandas())


@pytest.mark.parametrize("seed,bucket,lookback", [(6, 300, 300), (7, 3600, 300), (8, 301, 300), (9, 900, 60)])
def test_with_trailing_mean_equals_range_window(spark, seed, bucket, lookback):
    df = spark.createDataFrame(_rows(seed), SCHEMA)
    got = with_trailing_mean(df, ["k", "sub"], "ts", "v", "mean", lookback_s=lookback, bucket_s=bucket)
    w = Window.partitionBy("k", "sub").orderBy(F.unix_seconds("ts")).rangeBetween(-lookback, 0)
    want = df.withColumn("mean", F.avg("v").over(w))
    cols = ["k", "ts", "sub", "v", "m", "mean"]
    assert_same_rows(got.select(cols).toPandas(), want.select(cols).toPandas())


@pytest.mark.parametrize("seed,bucket", [(10, 60), (11, 3600)])
def test_with_last_marked_equals_running_max(spark, seed, bucket):
    df = spark.createDataFrame(_rows(seed), SCHEMA).dropDuplicates(["k", "ts", "sub"])
    got = with_last_marked(df, ["k"], ["ts", "sub"], "m", "ts", "start", bucket_s=bucket)
    w = Window.partitionBy("k").orderBy("ts", "sub").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("start", F.max(F.when(F.col("m"), F.col("ts"))).over(w))
    cols = ["k", "ts", "sub", "v", "m", "start"]
    assert_same_rows(got.select(cols).toPandas(), want.select(cols).toPandas())


def test_trailing_mean_rejects_lookback_over_bucket(spark):
    df = spark.createDataFrame(_rows(12, 5), SCHEMA)
    with pytest.raises(ValueError):
        with_trailing_mean(df, ["k"], "ts", "v", "mean", lookback_s=600, bucket_s=300)
