import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import hard_negatives
from fleetlake.llm.hard_negatives import bit_planes, exact_scores, mine_hard_negatives, subset_sums

from .rows import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("width, largest", [(1, 1), (8, 300), (13, 2**20), (64, 5)])
def test_lookups_give_whole_inner_products(width, largest):
    rng = np.random.default_rng(width)
    x, y = (rng.integers(-largest, largest, (n, width)) for n in (40, 7))
    assert (exact_scores(bit_planes(x), subset_sums(y)) == x @ y.T).all()


def plain_search(rows, positives=5, negatives=10):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, v, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in usable)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            in_band = [(s, i) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(in_band[:negatives], 1)]
    return sorted(found)


def mined(df):
    result = mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_equals_a_plain_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "_BLOCK_ROWS", block_rows)
    rng = random.Random(8)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(9)], rng.choice([0, 0, 1, 2])) for i in range(300)]
    rows += [(i, [0.5] * 9, i % 2) for i in range(300, 400)]  # ties
    rows += [(i, [0.0] * 9, 3) for i in range(400, 404)]
    rows += [(410, None, 1), (420, [None] * 9, 1), (430, [float("nan")] * 9, 1), (440, [1.0] * 9, None), (450, [float("inf")] * 9, 1)]
    rows += [(None, [1.0] * 9, 1), (460, [1.0], 1), (470, [], 1), (480, [0.25] * 9, 77)]
    df = spark.createDataFrame(rows, SCHEMA)
    as_stored = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    assert mined(with_clashing_columns(df.drop("label")).join(df.select("vec_id", "label"), "vec_id")) == plain_search(as_stored)


def test_blocks_of_vectors_are_not_gathered_on_the_driver(spark, capsys):
    """Each row that the search joins by part is a whole block, so few rows must not lead to a broadcast."""
    rows = [(i, [i / 50.0, 1.0], i % 2) for i in range(50)]
    mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [part" in plan and "BroadcastHashJoin [part" not in plan


def test_repeated_rows_and_empty_table(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.5, 0.0], 1), (2, [0.5, 0.0], 1)]
    assert mined(spark.createDataFrame(rows, SCHEMA)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame(rows[2:], SCHEMA)) == []
