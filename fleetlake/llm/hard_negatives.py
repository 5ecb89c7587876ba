"""Hard negatives for contrastive training: close vectors with another label.

Scores are exact inner products of integer vectors, found by table lookups.  For every
group of eight dimensions an anchor gets a table of its 256 subset sums.  The other rows are
stored as bit planes: one byte per group and bit, which is an index into that table.  Adding
the entries of a bit over all groups and the bits by their weights gives the whole product.

All rows meet all anchors, in blocks: the packed rows are cut into parts, and every part is
joined with every chunk of anchors.  Each pair of blocks keeps only the best few rows of each
anchor, so what is shuffled and merged grows with the anchors and parts, not with the pairs
of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored

_BLOCK_ROWS = 4096
_CHUNK_ANCHORS = 256
#: Scaled components from this size on could give scores beyond 64 bits.
_LARGEST = 2.0**25
_NONE = np.iinfo(np.int64).min

_COLUMNS = ["ids", "labels", "codes", "wanted"]
_BLOCK = "part int, ids binary, labels binary, codes binary, wanted binary"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_FOUND = "anchor_id long, place int, row_id long, score long"


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Bytes of integer vectors: ``[bit, group of eight dimensions, row]``; the last bit is the sign's."""
    rows, width = x.shape
    groups = -(-width // 8)
    padded = np.zeros((rows, groups, 8), dtype=np.int64)
    padded.reshape(rows, -1)[:, :width] = x
    bits = 1 + max((int(v).bit_length() for v in (x.max(initial=0), ~x.min(initial=0))), default=0)
    planes = [np.packbits((padded >> b) & 1 != 0, axis=2, bitorder="little")[:, :, 0].T for b in range(bits)]
    return np.ascontiguousarray(planes)


def subset_sums(x: np.ndarray) -> np.ndarray:
    """Sums of every subset of each eight dimensions: ``[group, subset, vector]``."""
    rows, width = x.shape
    groups = -(-width // 8)
    padded = np.zeros((groups * 8, rows), dtype=np.int64)
    padded[:width] = x.T
    sums = np.zeros((groups, 256, rows), dtype=np.int64)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + padded[i::8, None]
    return sums.astype(np.int32) if np.abs(sums).max(initial=0) * max(groups, 1) < 2**31 else sums


def exact_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all rows with all anchors, by lookups; missing dimensions count as zeros."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=np.int64)
    groups = min(planes.shape[1], len(sums))
    for bit in range(len(planes) - 1, -1, -1):
        part = np.zeros(total.shape, dtype=sums.dtype)
        for group in range(groups):
            part += sums[group].take(planes[bit, group], axis=0)
        total <<= 1
        if bit == len(planes) - 1:
            total -= part
        else:
            total += part
    return total


def _packed(vectors: DataFrame, scale: float, block_rows: int) -> DataFrame:
    """The rows of each partition as blocks, ordered by label and id."""

    def matrix(lists: pa.ListArray, empty: int, factor: float = 1) -> np.ndarray:
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        filled = np.full((len(lengths), int(lengths.max(initial=0))), empty, dtype=np.int64)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        filled[np.arange(filled.shape[1]) < lengths[:, None]] = np.floor(factor * values) if factor != 1 else values
        return filled

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        received = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(received) if received else None
        for start in range(0, table.num_rows if table else 0, block_rows):
            ids, labels, vectors, wanted = (c.combine_chunks() for c in table.slice(start, block_rows).columns)
            order = np.lexsort((ids, labels))
            x, scores = matrix(vectors, 0, scale)[order], matrix(wanted, _NONE)[order]
            numbers = (ids.to_numpy()[order], labels.to_numpy()[order], x, scores)
            columns = [pa.array([part], pa.int32()), *(pa.array([n.tobytes()], pa.binary()) for n in numbers)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", *_COLUMNS])

    return vectors.select("vec_id", "label", "embedding", "wanted").mapInArrow(pack, _BLOCK)


def _first(anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray, most: int) -> np.ndarray:
    """Positions of each anchor's first ``most`` rows, best scores first, then smaller ids."""
    order = np.lexsort((row_id, -score, anchor))
    ordered = anchor[order]
    place = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[place < most]


class _Block:
    """A block of rows as ``_packed`` stores it."""

    def __init__(self, ids: bytes, labels: bytes, codes: bytes, wanted: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.x, self.wanted = (np.frombuffer(b, np.int64).reshape(len(self.ids), -1) for b in (codes, wanted))


def _positives(rows: _Block, planes: np.ndarray, anchors: _Block, most: int) -> Iterator[tuple]:
    """The best rows of each anchor's label."""
    for label in np.intersect1d(rows.labels, anchors.labels):
        own, asking = rows.labels == label, anchors.labels == label
        ids, anchor_ids = rows.ids[own], anchors.ids[asking]
        scores = exact_scores(planes[:, :, own], subset_sums(anchors.x[asking]))
        scores[ids[:, None] == anchor_ids] = _NONE
        least = np.partition(scores, -most, axis=0)[-most] if len(ids) > most else _NONE
        row, anchor = np.nonzero((scores >= least) & (scores > _NONE))
        score = scores[row, anchor]
        best = _first(anchor, score, ids[row], most)
        yield anchor_ids[anchor[best]], np.zeros(len(best), np.int32), ids[row[best]], score[best]


def _negatives(
    rows: _Block, planes: np.ndarray, anchors: _Block, most: int, band: tuple[int, int]
) -> Iterator[tuple]:
    """The best rows of other labels in the band of each positive, whose scores the anchors hold."""
    wanted = anchors.wanted
    low = -(-band[0] * wanted // 100)
    high = band[1] * wanted // 100
    low[wanted == _NONE], high[wanted == _NONE] = 1, 0  # no such positive
    open_band = low <= high
    widest = np.where(open_band, low, -_NONE - 1).min(axis=1), np.where(open_band, high, _NONE).max(axis=1)
    for label in np.unique(anchors.labels):
        other, asking = rows.labels != label, np.flatnonzero(anchors.labels == label)
        ids = rows.ids[other]
        scores = exact_scores(planes[:, :, other], subset_sums(anchors.x[asking]))
        row, anchor = np.nonzero((scores >= widest[0][asking]) & (scores <= widest[1][asking]))
        score = scores[row, anchor]
        order = np.lexsort((ids[row], -score, anchor))
        row_id, score, anchor = ids[row][order], score[order], anchor[order]
        starts = np.searchsorted(anchor, np.arange(len(asking) + 1))
        for a, (start, end) in enumerate(zip(starts, starts[1:])):
            falling = -score[start:end]
            for place in np.flatnonzero(open_band[asking[a]]):
                first = start + np.searchsorted(falling, -high[asking[a], place], "left")
                last = start + np.searchsorted(falling, -low[asking[a], place], "right")
                found = slice(first, min(last, first + most))
                n = max(found.stop - found.start, 0)
                yield np.full(n, anchors.ids[asking[a]]), np.full(n, place, np.int32), row_id[found], score[found]


def _search(blocks: DataFrame, anchors: DataFrame, parts: int, find: Callable[..., Iterator[tuple]]) -> DataFrame:
    """What ``find`` keeps of every pair of a block of rows and a chunk of anchors."""
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    asked = anchors.select(every_part, *[F.col(c).alias(f"anchor_{c}") for c in _COLUMNS])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, planes = None, None
        for batch in batches:
            for pair in batch.to_pylist():
                if pair["codes"] != last:
                    last = pair["codes"]
                    rows = _Block(*[pair[c] for c in _COLUMNS])
                    planes = bit_planes(rows.x)
                if found := list(find(rows, planes, _Block(*[pair[f"anchor_{c}"] for c in _COLUMNS]))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*found)], names=["anchor_id", "place", "row_id", "score"]
                    )

    # A row of either side holds thousands of vectors, which Spark's size estimates don't see: never broadcast them.
    return blocks.hint("merge").join(asked, "part").mapInArrow(search, _FOUND)


def _ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: float = 256,
) -> DataFrame:
    """The best negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; components are scaled and rounded
    down to integers first.  An anchor's positives are its ``positives`` best other rows of
    the same label.  Negatives have another label and a score between the two percentages
    ``band`` of the positive's.  Higher scores come first, then smaller ids.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without an id, a label or a vector take no part, nor do those with a component that is
    null, not finite or, when scaled, 2**25 or more in size.  Shorter vectors count as filled
    up with zeros.  Of anchors with one id, the one with the smallest label and vector counts;
    rows with its id are not its positives, and other repeated rows count each.  An empty table gives no rows; further columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * F.lit(scale) < _LARGEST))
    rows = vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.col("embedding").cast("array<double>"),
        F.array().cast("array<long>").alias("wanted"),
        is_anchor.alias("is_anchor"),
    )
    counted = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    if not counted["anchors"]:
        return spark.createDataFrame([], _RESULT)
    spread = rows.repartition(-(-counted["rows"] // _BLOCK_ROWS), "vec_id")
    blocks = stored(_packed(spread, scale, _BLOCK_ROWS), "vector-blocks")
    parts = blocks.agg(F.max("part")).first()[0] + 1
    chunks = -(-counted["anchors"] // _CHUNK_ANCHORS)
    anchors = (
        rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "wanted")).alias("row")).select("vec_id", "row.*")
    )

    def positives_of(*pair) -> Iterator[tuple]:
        return _positives(*pair, most=positives)

    def negatives_of(*pair) -> Iterator[tuple]:
        return _negatives(*pair, most=negatives, band=band)

    near = _search(blocks, _packed(anchors.coalesce(chunks), scale, _CHUNK_ANCHORS), parts, positives_of)
    near = stored(_ranked(near, ["anchor_id"], positives), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("near"))
    asking = anchors.drop("wanted").join(scores, "vec_id").withColumn("wanted", F.col("near.score"))
    far = _search(blocks, _packed(asking.coalesce(chunks), scale, _CHUNK_ANCHORS), parts, negatives_of)
    pairs = near.select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        _ranked(far, ["anchor_id", "place"], negatives)
        .join(pairs, ["anchor_id", "place"])
        .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
