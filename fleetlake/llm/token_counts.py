"""Token counts under a byte-pair vocabulary, without producing ids.

A word starts as one symbol per character.  A heap holds the adjacent pairs that form a
vocabulary entry; the pair of the lowest rank (leftmost among equals) is merged, the
linked list of symbols is mended, and the new neighbours enter the heap.  The count is
the initial symbols minus the merges.  Characters outside the vocabulary count one
symbol for each of their bytes.

No entry joins characters across a space or a line break, so texts are counted word by
word, and each worker remembers the counts of words it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
#: Words whose counts are remembered per worker; dropping them costs time only.
_CACHED_WORDS = 1_500_000


class MergeCounter(dict):
    """Token counts by word: a plain word follows one space, other keys say what precedes them."""

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        pieces = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", p) for p in pieces):
            raise ValueError("the vocabulary joins characters across words")
        self._ranks = {p: r for p, r in pieces.items() if len(p) > 1}
        self._characters = {p for p in pieces if len(p) == 1}

    def __missing__(self, word: str) -> int:
        if len(self) > _CACHED_WORDS:
            self.clear()
        count = self[word] = self.merged(word if word[:1] == "\n" else SPACE + word.replace(" ", SPACE))
        return count

    def merged(self, symbols: str) -> int:
        """Symbols left of a string after all merges."""
        ranks, known = self._ranks, self._characters
        parts: list[str] = list(symbols)
        count = n = len(parts)
        if not known.issuperset(parts):
            count += sum(len(c.encode()) - 1 for c in parts if c not in known)
        heap = [(ranks[pair], i) for i, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in ranks]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j == n or not parts[i] or ranks.get(pair := parts[i] + parts[j]) != rank:
                continue  # one of the two has been merged since
            parts[i], parts[j] = pair, ""
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get(pair + parts[k])) is not None:
                    heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := ranks.get(parts[h] + pair)) is not None:
                heappush(heap, (r, h))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = text.replace("\n", " \n").split(" ")
        if "" in words:  # spaces in a row belong to the word that follows
            words = [c[1:] if c[0] == " " else c for c in re.findall(r" +[^ \n]*|\n[^ \n]*", " " + text)]
        return sum(map(self.__getitem__, words))


_COUNTERS: dict[str, MergeCounter] = {}


def merge_counter(path: str) -> MergeCounter:
    """The worker's counter for a vocabulary file, loaded once."""
    if path not in _COUNTERS:
        _COUNTERS[path] = MergeCounter(path)
    return _COUNTERS[path]


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens).  A null text counts as empty: no bytes, no tokens.  Every row gives
    a row, repeated ones too; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(vocabulary_file)
        for b in batches:
            counts = [counter.count(text.as_py() or "") for text in b.column("text")]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
