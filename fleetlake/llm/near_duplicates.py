"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in at most
three bits, then in some two segments they differ in at most one bit each.  For each pair
of segments, one fingerprint asks for the codeword indices nearest to its segments and
the other is stored under all indices within reach (``golay``), so every such pair meets
under a shared key; the join keeps those whose distance is small enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.golay import near_indices
from fleetlake.llm.storage import stored
from fleetlake.llm.text_batches import map_texts

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MOST_BITS = 3  # what three segments and one-bit lookups can promise
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Majority of the bits of the shingles' XXH64 values (seed 42); zero without words.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle.
    """
    words = _WORD.findall((text or "").encode("utf-8", "replace").lower())
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = np.array(hashes[i : i + _BLOCK], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the SimHash ``bits`` (a signed 64-bit integer) of every whole text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([simhash(t.as_py(), shingle_words) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), hashed, "doc_id long, bits long")


def _keys(fingerprints: DataFrame, every: bool) -> DataFrame:
    """One row per fingerprint and key: the nearest codewords' only, or ``every`` one within reach."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 4096):
                signed = b.column(0)[start : start + 4096].to_numpy()
                bits = signed.view(np.uint64)
                near = [near_indices(bits >> np.uint64(at) & np.uint64((1 << width) - 1)) for at, width in _SEGMENTS]
                for pair, ((i, used_i), (j, used_j)) in enumerate(combinations(near, 2)):
                    key = i[:, :, None] << 12 | j[:, None, :] | pair << 24
                    wanted = used_i[:, :, None] & used_j[:, None, :]
                    if not every:
                        key, wanted = key[:, :1, :1], wanted[:, :1, :1]
                    row = np.nonzero(wanted)[0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[wanted].astype(np.int32)), pa.array(signed[row])], names=["key", "bits"]
                    )

    return fingerprints.select("bits").mapInArrow(keyed, "key int, bits long")


def close_pairs(fingerprints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """All pairs ``(low, high)`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}")
    asked = _keys(fingerprints, every=False).withColumnRenamed("bits", "low")
    kept = _keys(fingerprints, every=True).withColumnRenamed("bits", "high")
    differing = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    near = (F.col("low") < F.col("high")) & (differing <= max_bits)
    # A fingerprint is kept under some 85 keys, of which Spark's size estimates know nothing: never broadcast them.
    return asked.join(kept.hint("merge"), (asked.key == kept.key) & near).select("low", "high").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group.  Equal fingerprints are compared once, however many
    documents share them.  Null and empty texts have fingerprint zero and are linked like
    others.  Every row gives a row; a group without any ``doc_id`` has a null
    ``component_id``; columns besides ``doc_id`` and ``text`` are ignored.
    """
    hashed = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(close_pairs(classes, max_bits), "low", "high")
    linked = classes.join(roots, classes.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root")
    )
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(groups, "root").select("bits", "component_id")
    return hashed.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = MOST_BITS) -> DataFrame:
    """Keep the document of the smallest ``doc_id`` in each near-duplicate group.

    Of repeated rows with that id one stays.  Documents without an id cannot be named by a
    group and all stay.
    """
    kept = near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(docs.columns)
