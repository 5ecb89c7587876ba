"""Ordered per-key sequences, split into time buckets.

A window partitioned by a key alone puts that key's whole history in one task,
and adaptive execution cannot split a window partition.  One bus line or one
vehicle id (null, for instance) may carry a large share of all reports, so
these helpers partition by key *and* time bucket and stitch the buckets:

* ``with_previous`` takes the predecessor of a bucket's first row from the last
  row of the key's latest earlier bucket (a small one-row-per-bucket table);
* ``with_trailing_mean`` copies the last ``lookback`` seconds of each bucket
  into the next one as context rows, so every range frame is complete.

Results equal those of a plain per-key window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One hour per bucket: a task holds at most one key-hour of rows.
DEFAULT_BUCKET_S = 3600


def _keyed(df: DataFrame, keys: Sequence[str], time_col: str, bucket_s: int) -> DataFrame:
    return df.withColumn("_seq_key", F.struct(*[F.col(k) for k in keys])).withColumn(
        "_seq_bucket", F.floor(F.unix_seconds(F.col(time_col)) / F.lit(bucket_s))
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Mapping[str, str],
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Attach values of each row's predecessor within its key.

    ``order`` lists columns sorted ascending with nulls first; its first column
    is the (non-null) time that defines buckets.  ``carry`` maps output column
    to source column.  The key's first row gets nulls.  Rows tied on ``order``
    must agree on the carried values, so include those in ``order``.
    """
    time_col = order[0]
    d = _keyed(df, keys, time_col, bucket_s)
    w = Window.partitionBy("_seq_key", "_seq_bucket").orderBy(*[F.col(c) for c in order])
    d = d.withColumn("_seq_first", F.row_number().over(w) == 1)
    for out, src in carry.items():
        d = d.withColumn(out, F.lag(F.col(src)).over(w))
    tail = F.struct(*[F.col(src).alias(out) for out, src in carry.items()])
    tails = d.groupBy("_seq_key", "_seq_bucket").agg(
        F.max_by(tail, F.struct(*[F.col(c) for c in order])).alias("_seq_tail")
    )
    before = tails.select(
        "_seq_key",
        "_seq_bucket",
        F.lag("_seq_tail")
        .over(Window.partitionBy("_seq_key").orderBy("_seq_bucket"))
        .alias("_seq_before"),
    )
    d = d.join(before, ["_seq_key", "_seq_bucket"], "left")
    for out in carry:
        d = d.withColumn(
            out,
            F.when(F.col("_seq_first"), F.col("_seq_before")[out]).otherwise(F.col(out)),
        )
    return d.drop("_seq_key", "_seq_bucket", "_seq_first", "_seq_before")


def with_trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    out: str,
    lookback_s: int = 300,
    bucket_s: int = DEFAULT_BUCKET_S,
    count_col: str | None = None,
) -> DataFrame:
    """Mean of non-null ``value_col`` over the key's rows in ``[t - lookback, t]``.

    With ``count_col`` every row stands for that many values and ``value_col`` is their sum.

    Times are whole epoch seconds; both ends are included, and so is every row
    of the same second.  Null when no value in the frame is non-null.
    """
    if lookback_s > bucket_s:
        raise ValueError("lookback_s must not exceed bucket_s")
    d = _keyed(df, keys, time_col, bucket_s).withColumn(
        "_seq_epoch", F.unix_seconds(F.col(time_col))
    )
    own = d.withColumn("_seq_own", F.lit(True))
    context = d.where(
        F.col("_seq_epoch") >= (F.col("_seq_bucket") + 1) * bucket_s - lookback_s
    ).select(
        "_seq_key",
        (F.col("_seq_bucket") + 1).alias("_seq_bucket"),
        "_seq_epoch",
        *[F.col(c) for c in (value_col, count_col) if c],
        F.lit(False).alias("_seq_own"),
    )
    w = (
        Window.partitionBy("_seq_key", "_seq_bucket")
        .orderBy("_seq_epoch")
        .rangeBetween(-lookback_s, 0)
    )
    mean = F.avg(value_col).over(w)
    if count_col is not None:
        mean = F.sum(value_col).over(w) / F.nullif(F.sum(count_col).over(w), F.lit(0))
    return (
        own.unionByName(context, allowMissingColumns=True)
        .withColumn(out, mean)
        .where("_seq_own")
        .drop("_seq_key", "_seq_bucket", "_seq_epoch", "_seq_own")
    )


def with_last_marked(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    mark: str,
    value_col: str,
    out: str,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Attach ``value_col`` of the latest row at or before each row whose ``mark`` is true.

    ``value_col`` must not decrease along ``order`` (a start time, for instance),
    so the latest marked value is the running maximum.  Rows before the key's
    first marked row get null.
    """
    time_col = order[0]
    d = _keyed(df, keys, time_col, bucket_s)
    running = (
        Window.partitionBy("_seq_key", "_seq_bucket")
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = F.when(F.col(mark), F.col(value_col))
    d = d.withColumn(out, F.max(marked).over(running))
    per_bucket = d.groupBy("_seq_key", "_seq_bucket").agg(F.max(marked).alias("_seq_mark"))
    earlier = per_bucket.select(
        "_seq_key",
        "_seq_bucket",
        F.max("_seq_mark")
        .over(
            Window.partitionBy("_seq_key")
            .orderBy("_seq_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_seq_earlier"),
    )
    return (
        d.join(earlier, ["_seq_key", "_seq_bucket"], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("_seq_earlier")))
        .drop("_seq_key", "_seq_bucket", "_seq_earlier")
    )
