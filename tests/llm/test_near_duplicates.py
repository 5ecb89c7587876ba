import random

import numpy as np
import pytest

from fleetlake.llm.components import connected_components
from fleetlake.llm.golay import near_indices
from fleetlake.llm.near_duplicates import close_pairs, keep_one_per_group, near_duplicates, simhash

from .rows import SCHEMA, documents, sentence, with_clashing_columns


def test_values_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 23, 5000)
    b = a ^ (1 << rng.integers(0, 23, 5000))
    (near, _), (reach, used) = near_indices(a), near_indices(b)
    assert ((near[:, :1] == reach) & used).any(axis=1).all()


def test_pairs_equal_brute_force(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:40]:
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            v ^= 1 << bit
        values.append(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in set(signed)], "bits long")
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert want and {tuple(r) for r in close_pairs(rows).collect()} == want
    with pytest.raises(ValueError):
        close_pairs(rows, 4)


def test_keys_of_fingerprints_are_not_gathered_on_the_driver(spark, capsys):
    """A small table has many keys, so its size must not lead to a broadcast."""
    close_pairs(spark.range(4).toDF("bits")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [key" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1200)] + [(3, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(1000, 1200)}


def test_groups_on_odd_rows(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = sentence(rng, words, 400)
    texts = [base, base.upper(), base + " end", None, "", " \t ", "one", sentence(rng, words, 400), base]
    docs = with_clashing_columns(documents(spark, texts))
    docs = docs.union(docs.where("doc_id = 8"))  # a repeated row
    found = sorted((r.doc_id, r.component_id, r.fingerprint) for r in near_duplicates(docs).collect())
    prints = [simhash(t) for t in [*texts[:8], texts[7], texts[8]]]
    assert [f for _, _, f in found] == [f"{p:016x}" for p in prints]
    assert [c for _, c, _ in found] == [1, 1, 1, 4, 4, 4, 7, 8, 8, 1]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 7, 8]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
