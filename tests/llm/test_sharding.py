import zlib

from fleetlake.llm import sharding

from .rows import SCHEMA, documents, with_clashing_columns


def test_shards_are_contiguous_and_balanced(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_ROWS_PER_PART", 50)
    texts = [None, "", *("é" * (i * 7 % 90) for i in range(500))]
    docs = with_clashing_columns(documents(spark, texts))
    docs = docs.union(docs.where("doc_id = 9"))
    found = sharding.shard_by_size(docs, shards=8).toPandas()
    assert len(found) == 503
    sizes = dict(zip(found.doc_id, found["size"]))
    assert all(sizes[i] == len((t or "").encode()) + 8 for i, t in enumerate(texts, 1))
    assert all(c == zlib.crc32((texts[i - 1] or "").encode()) for i, c in zip(found.doc_id, found.text_crc32))
    shards = found.sort_values(["shard", "slot"])
    assert shards.doc_id.is_monotonic_increasing
    for _, own in shards.groupby("shard"):
        assert own.slot.tolist() == list(range(len(own)))
    totals = found.groupby("shard")["size"].sum()
    assert len(totals) == 8 and totals.max() - totals.min() <= 2 * found["size"].max()


def test_empty_and_tiny_tables(spark):
    assert sharding.shard_by_size(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.slot for r in sharding.shard_by_size(documents(spark, ["a"])).collect()] == [0]
