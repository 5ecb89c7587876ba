import pyarrow as pa

from fleetlake.llm.text_batches import BATCH_BYTES, BATCH_BYTES_KEY, map_texts

from .rows import documents


def _batch_sizes(docs):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows]), pa.array([b.nbytes])], names=["n", "size"])

    return map_texts(docs.select("doc_id", "text"), sizes, "n long, size long").collect()


def test_batches_of_long_texts_stay_small(spark):
    docs = documents(spark, ["word " * 100_000] * 40).coalesce(1)
    try:
        spark.conf.unset(BATCH_BYTES_KEY)
        found = _batch_sizes(docs)
        assert sum(r.n for r in found) == 40
        assert max(r.size for r in found) < 2 * BATCH_BYTES
        spark.conf.set(BATCH_BYTES_KEY, str(1 << 30))  # the session's own choice counts
        assert [r.n for r in _batch_sizes(docs)] == [40]
    finally:
        spark.conf.unset(BATCH_BYTES_KEY)
