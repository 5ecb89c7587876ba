"""Packing documents into fixed training windows, in order, with little padding.

Documents are tokenized and laid end to end in the order in which they are stored.
The stream is cut into windows of at most ``window`` tokens.  Dynamic programming
chooses the cuts: each window costs its padding, and a cut inside a document costs a
penalty, small at the end of a sentence and larger elsewhere.  Because padding is
linear in the cut positions, the best predecessor of a cut is the minimum of a
sliding window, kept in a monotone queue, so the search is linear in the candidates.

Each task packs the documents of its own input split, so nothing is shuffled and a
lost task is redone alone with the same result.  A task holds one block of windows at
a time.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetlake.llm.text_batches import map_texts

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
_ARROW = pa.schema([(f.split()[0], pa.int64()) for f in PIECES.split(", ")])

#: Texts in which lower-casing each word before the tokenizer does so could change its ids.
_KEEP_CASE = re.compile("[^\x00-ɏ]|<\\|")
#: A worker remembers the ids of twice as many words at most, none of them longer than that.
_CACHED_WORDS = 250_000
_CACHED_LENGTH = 64
#: Marks that the tokenizer keeps apart from a word of letters before them.
_MARKS = ".,;:!?*&%$#"
#: How byte-level vocabularies write the bytes without a printable Latin-1 character.
_BYTE_LETTERS = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}


class WordTokenizer:
    """Token ids of texts, remembering the ids of words seen before.

    For tokenizers that drop white space and never join characters across it, such as
    lower-casing BPE with word ends; the ids equal those of encoding the text whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Words used since the last turnover, and those used between the two turnovers before it:
        # frequent words stay known while rare ones are forgotten.
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._merge = self._tokenizer.model.tokenize
        vocabulary = self._tokenizer.get_vocab()
        self._as_bytes = [i.to_bytes(4, "little") for i in range(max(vocabulary.values()) + 1)]
        #: By token id: does the token end a sentence?
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_sentence[[i for token, i in vocabulary.items() if re.search(r"[.!?](</w>)?$", token)]] = True

    def _encode(self, word: str) -> bytes:
        """Encode a word; letters and the marks after them are encoded apart, as the tokenizer does."""
        if word.isalpha():
            if word.isascii() and word.islower():
                return b"".join([self._as_bytes[t.id] for t in self._merge(word)])
            if word.islower() and not _KEEP_CASE.search(word):
                letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
                return b"".join([self._as_bytes[t.id] for t in self._merge(letters)])
        else:
            stem = word.rstrip(_MARKS)
            # lower-casing can add a combining mark, which the tokenizer joins to what follows
            if len(stem) < len(word) and stem.isalpha() and (stem.isascii() or stem.lower().isalpha()):
                marks = word[len(stem) :]
                return (self._recent.get(stem) or self._find(stem)) + (self._recent.get(marks) or self._find(marks))
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _find(self, word: str) -> bytes:
        """Ids of a word that was not used recently."""
        found = self._older.get(word)
        if found is None:
            found = self._encode(word)
        if len(word) <= _CACHED_LENGTH:
            self._recent[word] = found
            if len(self._recent) >= _CACHED_WORDS:
                self._older, self._recent = self._recent, {}
        return found

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if not _KEEP_CASE.search(text):
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        found = list(map(self._recent.get, words))
        if None in found:
            found = [self._find(w) if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, loaded once."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def best_cuts(positions: list[int], penalties: list[float], window: int) -> list[int]:
    """Choose cut positions from 0 to the last candidate, no two more than ``window`` apart.

    ``positions`` ascend, start at 0 and have no gap over ``window``.  The choice has the
    least sum of padding (``window`` minus distance, for each window) and of the
    penalties of the cuts.
    """
    n = len(positions)
    # reach[i]: least cost of cutting at i, plus positions[i]; a window that starts there adds the same to all
    reach, previous = [0.0] * n, [0] * n
    queue: deque[int] = deque([0])
    for j in range(1, n):
        at = positions[j]
        while at - positions[queue[0]] > window:
            queue.popleft()
        i = queue[0]
        previous[j] = i
        value = reach[j] = reach[i] + window + penalties[j]
        while queue and reach[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], n - 1
    while j:
        cuts.append(positions[j])
        j = previous[j]
    return [0, *reversed(cuts)]


class Packer:
    """Packs a stream of tokenized documents; holds at most one block of windows."""

    def __init__(self, ends_sentence, window, sentence_penalty, split_penalty, block_windows=256):
        self.ends_sentence = ends_sentence
        self.window, self.block = window, window * block_windows
        self.sentence_penalty, self.split_penalty = sentence_penalty, split_penalty
        self.waiting: list[tuple[int | None, int, int, bytes]] = []  # doc_id, start, doc_tokens, ids
        self.tokens = 0
        self.sequences = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        for start in range(0, total, self.block):  # a document longer than a block comes in parts
            part = ids[4 * start : 4 * (start + self.block)]
            self.waiting.append((doc_id, start, total, part))
            self.tokens += len(part) // 4
            if self.tokens >= self.block:
                yield from self.flush(last=False)

    def _candidates(self) -> tuple[list[int], list[float]]:
        """Where the waiting stream may be cut, and the penalty of each place."""
        marks = self.ends_sentence[np.frombuffer(b"".join(w[3] for w in self.waiting), dtype="<u4")]
        penalty = np.where(marks, self.sentence_penalty, np.inf)
        penalty[self.window // 16 - 1 :: self.window // 16] = np.minimum(
            penalty[self.window // 16 - 1 :: self.window // 16], self.split_penalty
        )
        ends = np.cumsum([len(w[3]) // 4 for w in self.waiting]) - 1
        whole = [start + len(ids) // 4 == total for _, start, total, ids in self.waiting]
        penalty[ends[whole]] = 0
        penalty[-1] = 0
        at = np.flatnonzero(np.isfinite(penalty))
        return [0, *(at + 1).tolist()], [0.0, *penalty[at].tolist()]

    def flush(self, last: bool = True) -> Iterator[tuple]:
        """Cut what waits into windows; unless ``last``, the final window waits for more."""
        if not self.waiting:
            return
        cuts = best_cuts(*self._candidates(), self.window)
        if not last:
            cuts.pop()
        left, waiting, at = [], iter(self.waiting), 0
        piece = next(waiting, None)
        for begin, end in zip(cuts, cuts[1:]):
            while piece and at < end:
                doc_id, start, total, ids = piece
                taken = min(len(ids) // 4, end - at)
                yield doc_id, start, taken, zlib.crc32(ids[: 4 * taken]), total, self.sequences, at - begin
                at += taken
                rest = ids[4 * taken :]
                piece = (doc_id, start + taken, total, rest) if rest else next(waiting, None)
            self.sequences += 1
        if piece:
            left = [piece, *waiting]
        self.waiting, self.tokens = left, sum(len(w[3]) // 4 for w in left)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    sentence_penalty: float = 12,
    split_penalty: float = 64,
) -> DataFrame:
    """Pack every document into training windows; one row per piece of a document.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with the closing ``end_id``), ``sequence_id`` and ``offset`` in that
    sequence.  Penalties are in tokens of padding.  A null or empty text is a document of
    just ``end_id``; repeated rows are packed each; an empty table gives no rows; columns
    besides ``doc_id`` and ``text`` are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        packer = Packer(tokenizer.ends_sentence, window, sentence_penalty, split_penalty)
        packer.sequences = TaskContext.get().partitionId() << 33
        end = int(end_id).to_bytes(4, "little")
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(_ARROW))]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_ARROW)

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                rows.extend(packer.add(doc_id, tokenizer.ids(text.as_py() or "") + end))
            if rows:
                yield batch()
        rows.extend(packer.flush())
        yield batch()

    return map_texts(docs.select("doc_id", "text"), pack, PIECES)
