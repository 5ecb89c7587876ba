"""Languages of a text as a mixture, from character n-grams.

Every training text adds its letter trigrams to the profile of its language.  A document
is then explained as a mixture of profiles: expectation-maximisation finds the share of
each language that makes the document's trigrams likeliest.  Languages leave the set one
at a time, smallest share first, as long as the likelihood lost is less than the penalty
saved, so a text in one language gets one, and a text in two gets two.  Shares say nothing
of whether a text is in any of the languages; for that its likelihood is compared with that
under a background in which all trigrams are equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text_batches import map_texts

BUCKETS = 1 << 15  # trigrams are hashed to so many features
UNKNOWN = "und"
#: Cost, in nats and per log of the trigram count, of one more language.
PENALTY = 6.0
#: Share of a training text's usual gain over the background that a known text has, less so many standard errors.
LEAST_GAIN, ERRORS = 0.25, 4.0
_BLOCK = 1 << 16  # characters taken at once, and the rest of the last word


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str) -> np.ndarray:
    """Hashed letter trigrams in order; everything between letters is one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    letter = _letters()[codes]
    codes = np.append(codes[:1] * 0, (codes * letter)[letter | np.roll(letter, 1)])
    middle = codes[1:-1]
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ middle * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return mixed[middle > 0] >> np.uint32(17)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and their counts; a short text lists each occurrence, a long one each feature once."""
    if len(text) <= _BLOCK:
        found = trigrams(text)
        return found, np.ones(len(found))
    total, start = np.zeros(BUCKETS), 0
    while start < len(text):
        end = start + _BLOCK
        while end < len(text) and text[end - 1].isalpha():  # blocks end between words
            end += 1
        total += np.bincount(trigrams(text[start:end]), minlength=BUCKETS)
        start = end
    return np.flatnonzero(total), total[total > 0]


def train_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Probabilities of the trigram features for each value of ``lang``, over all rows.

    What reaches the driver is one number per language and feature.  Rows with a null
    ``lang`` or ``text`` teach nothing.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                np.add.at(counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64)), *trigram_counts(text.as_py()))
        for lang, values in counts.items():
            used = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(values[used])],
                names=["lang", "feature", "n"],
            )

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    totals = map_texts(labelled, counted, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n"))
    table = totals.toPandas()
    profiles = {}
    for lang, rows in table.groupby("lang"):
        counts = np.full(BUCKETS, 0.5)
        counts[rows["feature"]] += rows.iloc[:, 2]
        profiles[lang] = counts / counts.sum()
    return profiles


def mixture(
    features: np.ndarray, counts: np.ndarray, profiles: np.ndarray, penalty: float = PENALTY, rounds: int = 5
) -> np.ndarray:
    """Share of each profile in a document's trigrams; zero for languages outside the chosen set.

    ``profiles`` holds probabilities, one row per feature and one column per language.
    """
    likelihood, n = profiles[features], counts.sum()
    cost = penalty * np.log1p(n)

    def fitted(part: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, float]:
        share = share / share.sum()
        for _ in range(rounds if len(share) > 1 else 0):
            share = share * ((counts / (part @ share)) @ part) / n
        return share, float(counts @ np.log(part @ share)) - cost * len(share)

    members = np.arange(len(profiles.T))
    share, value = fitted(likelihood, np.ones(len(members)))
    while len(members) > 1:
        kept = np.arange(len(members)) != share.argmin()
        fewer = likelihood[:, kept]
        new_share, new_value = fitted(fewer, share[kept] + 1e-6)
        if new_value < value:
            break
        members, likelihood, share, value = members[kept], fewer, new_share, new_value
    shares = np.zeros(len(profiles.T))
    shares[members] = share
    return shares


def usual_gains(profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation, per language, of what a training trigram's log-likelihood gains over the background."""
    gains = np.log(profiles * BUCKETS)
    seen = profiles - profiles.min(axis=0)  # without what smoothing gave to trigrams never met
    seen = seen / np.maximum(seen.sum(axis=0), 1e-300)
    mean = (seen * gains).sum(axis=0)
    return mean, np.sqrt((seen * (gains - mean) ** 2).sum(axis=0))


def is_known(
    features: np.ndarray, counts: np.ndarray, shares: np.ndarray, profiles: np.ndarray, usual: tuple[np.ndarray, np.ndarray]
) -> bool:
    """Does the mixture explain the trigrams enough better than the background does?"""
    n = counts.sum()
    gain = counts @ np.log(profiles[features] @ shares * BUCKETS) / n
    mean, deviation = (shares @ u for u in usual)
    return bool(gain >= LEAST_GAIN * mean - ERRORS * deviation / np.sqrt(n))


def mixture_finder(profiles: Mapping[str, np.ndarray], allow_unknown: bool) -> Callable[[str | None], np.ndarray]:
    """A function that gives a text's share of each profile's language, names in order.

    All shares are 0 for a text without letters and, with ``allow_unknown``, for one in none of
    the languages.
    """
    names = sorted(profiles)
    table = np.array([profiles[name] for name in names]).reshape(len(names), BUCKETS).T.copy()
    usual = usual_gains(table)

    def shares_of(text: str | None) -> np.ndarray:
        features, counts = trigram_counts(text or "")
        shares = mixture(features, counts, table) if names and len(features) else np.zeros(len(names))
        if allow_unknown and shares.any() and not is_known(features, counts, shares, table, usual):
            return np.zeros(len(names))
        return shares

    return shares_of


def identify_languages(docs: DataFrame, profiles: Mapping[str, np.ndarray], allow_unknown: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to every document.

    ``score`` is the share of the main language; ``lang_shares`` has the share of each
    language found.  A text that is null or has no letter is ``und`` with score 0 and no
    shares, as is every text without any profile and, with ``allow_unknown``, a text in none of
    the languages.  Columns of these names are replaced.
    """
    names = sorted(profiles)
    shares_of = mixture_finder(profiles, allow_unknown)
    docs = docs.drop("lang_pred", "score", "lang_shares")
    at = docs.columns.index("text")
    schema = docs.select(
        "*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.expr("map('', 0D)").alias("lang_shares")
    ).schema

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [shares_of(text.as_py()) for text in b.column(at)]
            main = [names[s.argmax()] if s.any() else UNKNOWN for s in found]
            score = [float(min(s.max(initial=0), 1)) for s in found]
            shares = [[(names[i], float(s[i])) for i in np.flatnonzero(s)] for s in found]
            columns = [pa.array(main, pa.string()), pa.array(score, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*b.columns, *columns], names=schema.names)

    return map_texts(docs, identified, schema)


def keep_identified(docs: DataFrame, profiles: Mapping[str, np.ndarray], least_share: float = 0.4) -> DataFrame:
    """The documents in known languages, the main one with at least ``least_share``, with their own columns.

    Null texts and texts without letters go.  Every row is judged by its own text, so repeated
    rows stay or go together; without any profile all go.
    """
    shares_of = mixture_finder(profiles, allow_unknown=True)
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            main = [shares_of(text.as_py()).max(initial=0) for text in b.column(at)]
            yield b.filter(pa.array([0 < share >= least_share for share in main], pa.bool_()))

    return map_texts(docs, kept, docs.schema)
