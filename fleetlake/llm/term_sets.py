"""Membership tests for sets of terms inside higher-order functions.

Terms are hashed to a fixed number of buckets, and a set is one bit per bucket.  The set
has the same small size whatever the corpus, so it travels with the query, and a test is
an array access instead of a join of every word of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket(term: Column, bits: int) -> Column:
    """Bucket of a term among ``2 ** bits``."""
    return F.xxhash64(term).bitwiseAND(F.lit((1 << bits) - 1))


def bit_set(buckets: DataFrame, bits: int) -> Column:
    """The buckets in the first column of ``buckets``, as a constant array of 64-bit words."""
    b = F.col(buckets.columns[0])
    words = buckets.groupBy(F.shiftright(b, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), b.bitwiseAND(F.lit(63)).cast("int"))).alias("word")
    )
    dense = [0] * max(1, (1 << bits) // 64)
    for row in words.toLocalIterator():
        dense[row["at"]] = row["word"]
    return F.from_json(F.lit("[" + ",".join(map(str, dense)) + "]"), "array<bigint>")


def contains(members: Column, bucket_number: Column) -> Column:
    """Is the bucket in the set?"""
    word = F.get(members, F.shiftright(bucket_number, 6).cast("int"))
    return F.getbit(word, bucket_number.bitwiseAND(F.lit(63)).cast("int")) == 1
