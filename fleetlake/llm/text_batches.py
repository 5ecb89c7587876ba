"""Whole texts on their way to Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def map_texts(
    docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``docs.mapInArrow`` in batches of about 4 MB.

    By default a batch holds 10,000 rows or 64 MB.  With whole documents that is tens of MB, of
    which the executor and its Python worker each keep several copies outside the JVM's heap.
    The limit is a setting of the session; one that the session already has is kept.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_KEY, None) is None:
        conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))
    return docs.mapInArrow(function, schema)
