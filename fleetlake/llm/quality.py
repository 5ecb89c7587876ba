"""Text quality by co-training two classifiers that see different sides of a document.

One classifier sees the content (character classes, repetition, word lengths), the other
only the page's metadata: source, language tag, size and line layout.  Each is fitted on
the labelled documents; then each labels the documents it is sure of for the other, and
both are fitted again, over several rounds.  A last, small classifier learns from labelled
documents that neither has seen how far to trust each view, and its probability is
the score of every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.text_batches import map_texts

CONTENT, PAGE = "content_view", "page_view"
_SOURCES, _LANGS = 16, 8  # hashed one-hot slots
#: Probability from which a view labels a document for the other one.
CONFIDENT = 0.95
#: Characters looked at together; longer texts are summed up block by block.
_BLOCK = 1 << 20
_SPACE = re.compile(r"\s")


def _classes() -> np.ndarray:
    """Class of each character below U+0250: lower, upper, digit, space, stop mark, other."""
    kinds = np.full(0x250, 5)
    for code in range(0x250):
        c = chr(code)
        for kind, is_kind in enumerate((c.islower(), c.isupper(), c.isdigit(), c.isspace(), c in ".,;:!?'\"()-")):
            if is_kind:
                kinds[code] = kind
                break
    return kinds


_KINDS = _classes()


def content_features(text: str) -> list[float]:
    """Shares of character classes, repetition and word length of a whole text."""
    kinds, words, repeated, long_words = np.zeros(7), 0, 0, 0
    distinct: set[str] = set()
    start, last = 0, []
    while start < len(text):
        space = _SPACE.search(text, start + _BLOCK)  # blocks end between words
        end = space.start() if space else len(text)
        part, start = text[start:end], end
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), dtype="<u4")
        near = codes < 0x250
        kinds[:6] += np.bincount(_KINDS[codes[near]], minlength=6)
        kinds[6] += len(codes) - near.sum()
        listed = part.split()
        words += len(listed)
        listed = last + listed
        repeated += sum(map(str.__eq__, listed, listed[1:]))
        last = listed[-1:]
        distinct.update(listed)
    n, w = max(len(text), 1), max(words, 1)
    return [*(kinds / n), repeated / w, len(distinct) / w, min(n / w, 50) / 10, float(np.log1p(words))]


def page_features(text: str, lang: str | None, source: str | None) -> list[float]:
    """What is known of a page without reading it: source, language tag, size, lines."""
    lines = text.count("\n") + 1
    slots = [0.0] * (_SOURCES + _LANGS)
    slots[zlib.crc32((source or "").encode()) % _SOURCES] = 1.0
    slots[_SOURCES + zlib.crc32((lang or "").encode()) % _LANGS] = 1.0
    return [float(np.log1p(len(text))), float(np.log1p(lines)), float(np.log1p(len(text) / lines)), *slots]


def with_views(docs: DataFrame, whole: bool = False) -> DataFrame:
    """``doc_id`` and the two feature arrays of every document; a null text counts as empty.

    With ``whole`` the document itself comes along as ``row``.
    """
    columns = ["*"] if whole else ["doc_id", "text", "lang", "source"]
    rows = docs.select(F.struct(*columns).alias("row"))
    empty = F.array().cast("array<double>")
    schema = rows.select(*["row"] * whole, "row.doc_id", empty.alias(CONTENT), empty.alias(PAGE)).schema

    def viewed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row = b.column(0)
            content, page = [], []
            for t, l, s in zip(row.field("text"), row.field("lang").to_pylist(), row.field("source").to_pylist()):
                t = t.as_py() or ""
                content.append(content_features(t))
                page.append(page_features(t, l, s))
            arrays = [pa.array(v, pa.list_(pa.float64())) for v in (content, page)]
            yield pa.RecordBatch.from_arrays([*[row] * whole, row.field("doc_id"), *arrays], names=schema.names)

    return map_texts(rows, viewed, schema)


@dataclass(frozen=True)
class Linear:
    """A fitted logistic model."""

    intercept: float
    weights: tuple[float, ...]

    def logit(self, features: Column) -> Column:
        terms = [F.get(features, i) * w for i, w in enumerate(self.weights) if w]
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class QualityModel:
    content: Linear
    page: Linear
    combined: Linear

    def scores(self) -> dict[str, Column]:
        """Columns for documents with views: the probability of good quality, and each view's."""
        logits = [self.content.logit(F.col(CONTENT)), self.page.logit(F.col(PAGE))]
        both = self.combined.logit(F.array(*[_clipped(x) for x in logits]))
        return {name: _probability(x) for name, x in zip(("score", "content_score", "page_score"), (both, *logits))}


def _clipped(logit: Column) -> Column:
    return F.greatest(F.least(logit, F.lit(12.0)), F.lit(-12.0))


def _probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-_clipped(logit)))


def _fit(rows: DataFrame, features: Column, label: Column) -> Linear:
    data = rows.select(array_to_vector(features).alias("features"), label.cast("double").alias("label")).where("label is not null")
    model = LogisticRegression(regParam=1e-3, maxIter=25).fit(data)
    return Linear(float(model.intercept), tuple(map(float, model.coefficients)))


def co_train(viewed: DataFrame, labels: DataFrame, rounds: int = 2) -> QualityModel:
    """Fit both views and their combination on all rows of ``viewed`` (``doc_id`` and the views).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); of several labels of a document
    the highest counts.  Without labels of both kinds nothing can be told apart, and every
    document is scored as good.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = viewed.select("doc_id", CONTENT, PAGE).join(known, "doc_id", "left")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    rows = rows.select(CONTENT, PAGE, "quality", (held & F.col("quality").isNotNull()).alias("held")).persist()
    try:
        kinds = {(r["held"], r["quality"]) for r in rows.where("quality is not null").select("held", "quality").distinct().collect()}
        if not {(False, 0), (False, 1)} <= kinds:
            sure = Linear(12.0, ())
            return QualityModel(sure, sure, sure)
        taught = rows.where("not held")
        label = F.col("quality")
        content, page = _fit(taught, F.col(CONTENT), label), _fit(taught, F.col(PAGE), label)
        for _ in range(rounds):
            by_content, by_page = (_confident(m.logit(F.col(v))) for m, v in ((content, CONTENT), (page, PAGE)))
            content = _fit(taught, F.col(CONTENT), F.coalesce(label, by_page))
            page = _fit(taught, F.col(PAGE), F.coalesce(label, by_content))
        logits = F.array(_clipped(content.logit(F.col(CONTENT))), _clipped(page.logit(F.col(PAGE))))
        unseen = rows.where("held") if {(True, 0), (True, 1)} <= kinds else taught
        return QualityModel(content, page, _fit(unseen, logits, label))
    finally:
        rows.unpersist()


def _confident(logit: Column) -> Column:
    """1 or 0 where the view is sure, null elsewhere."""
    p = _probability(logit)
    return F.when(p >= CONFIDENT, 1).when(p <= 1 - CONFIDENT, 0)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score``, ``content_score``, ``page_score`` and ``keep`` (score from ``threshold`` on).

    Every row gives a row, repeated ones too; null and empty texts are scored by their
    features like others; columns besides ``doc_id``, ``text``, ``lang`` and ``source`` are ignored.
    """
    viewed = stored(with_views(docs), "quality-views")
    model = co_train(viewed, labels)
    return viewed.select("doc_id", *[c.alias(name) for name, c in model.scores().items()]).withColumn(
        "keep", F.col("score") >= threshold
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, with their own columns.

    Null and empty texts are scored by their features like others, and repeated rows stay or
    go together.
    """
    viewed = stored(with_views(docs, whole=True), "quality-rows")
    model = co_train(viewed, labels)
    return viewed.where(model.scores()["score"] >= threshold).select("row.*")
