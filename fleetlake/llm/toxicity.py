"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words are read as classes: insult, threat, target, negation, reported speech.  One small
transducer per class pattern runs over the words of a clause, and their composition
weighs each insult or threat by what stands around it: more if it is aimed at someone,
less if it is negated or only reported.  Clauses without an insult or threat cost no more
than the search for those words.

The insult lexicon starts from a short list and learns further words and word stems from
labelled texts.  A document's score turns the weight of its clauses, in total and per
word, into a probability fitted on the same texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSULTS = (
    "bastard bitch clown coward creep degenerate disgusting dumb dumbass filth freak garbage idiot imbecile jerk "
    "loser lowlife maggot moron parasite pathetic pig rat scum shithead stupid subhuman trash ugly vermin worthless "
    "abschaum arschloch dumm dummkopf idiota imbécil connard crétin débile escoria estúpido idiote ordure stupide"
).split()
THREATS = "kill hurt murder strangle stab shoot burn hang töten umbringen schlagen tuer frapper matar golpear".split()
TARGETS = "you your he him she her they them du dich dir sie ihr tu toi te vous il elle ils tú ti usted él ella".split()
NEGATIONS = "not never no isn't aren't wasn't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called calls wrote claimed quoted sagte nannte schrieb dit disait écrit dijo llamó escribió".split()

_WORD = re.compile(r"[^\W\d_]+(?:'t)?")
_CLAUSE_ENDS = ".!?;\n"
_CLAUSE_END = re.compile(f"[{_CLAUSE_ENDS}]")
_STEM_LENGTHS = (4, 5)


def _class_of() -> dict[str, str]:
    groups = {"target": TARGETS, "negation": NEGATIONS, "report": REPORTS, "threat": THREATS}
    return {word: name for name, words in groups.items() for word in words}


_CLASSES = _class_of()


@dataclass(frozen=True)
class Transducer:
    """Moves between states on word classes; each state multiplies what is read in it.

    ``hold`` is how many words a state lasts before the transducer returns to the start.
    """

    enters: str
    factors: dict[str, float]
    hold: int

    def factor(self, word_class: str, since: int | None) -> float:
        return self.factors.get(word_class, 1.0) if since is not None and since <= self.hold else 1.0


#: Composed in this order, a word's weight passes through all of them.  These read a clause
#: from its start and see what stands before an insult or threat ...
FORWARD = (
    Transducer("target", {"insult": 1.2}, hold=6),
    Transducer("negation", {"insult": 0.5, "threat": 0.3}, hold=2),
    Transducer("report", {"insult": 0.6, "threat": 0.5}, hold=8),
)
#: ... and these read it from its end and see what follows ("idiot you are", "idiot, said he").
#: A negation that follows mostly belongs to the next verb ("the idiot never listens").
BACKWARD = (
    Transducer("target", {"insult": 1.2}, hold=3),
    Transducer("report", {"insult": 0.6, "threat": 0.5}, hold=3),
)
_THREAT_WEIGHT = 0.5  # a threatening verb needs a target before or after it
_TARGET_REACH = 6  # words between a target and the threat after it


def _through(grammar: tuple[Transducer, ...], words: Iterable[tuple[str, float]]) -> list[tuple[str, float]]:
    """The words with the weights that the composed transducers give them."""
    since: list[int | None] = [None] * len(grammar)
    read = []
    for word_class, weight in words:
        for i, t in enumerate(grammar):
            since[i] = None if since[i] is None else since[i] + 1
            weight *= t.factor(word_class, since[i])
            if word_class == t.enters:
                since[i] = 0
        read.append((word_class, weight))
    return read


def clause_weight(words: Iterable[tuple[str, float]]) -> float:
    """Weight of a clause of ``(class, weight)`` words, read in both directions."""
    words = _through(BACKWARD, reversed(_through(FORWARD, words)))[::-1]
    targets = [i for i, (word_class, _) in enumerate(words) if word_class == "target"]
    total, target = 0.0, None
    for i, (word_class, weight) in enumerate(words):
        if word_class == "target":
            target = i
        aimed = target is not None and i - target <= _TARGET_REACH or bool(targets) and targets[-1] > i
        if word_class == "insult" or word_class == "threat" and aimed:
            total += weight
    return total


@dataclass
class Model:
    """Insult weights of whole words and of word stems, and the coefficients of the score."""

    words: dict[str, float]
    stems: dict[str, float]
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-3.5, 2.0, 1.0]))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in {*self.words, *self.stems, *THREATS}:
            found.add_word(term, len(term))
        found.make_automaton()
        return found

    def _read(self, word: str) -> tuple[str, float]:
        weight = self.words.get(word) or max((self.stems.get(word[:n], 0.0) for n in _STEM_LENGTHS), default=0.0)
        if weight:
            return "insult", weight
        known = _CLASSES.get(word, "")
        return known, _THREAT_WEIGHT if known == "threat" else 0.0

    def features(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, float, float]:
        """One, and the clauses' weight in total and per hundred words, on a log scale."""
        text = text.lower()
        total, read_to = 0.0, 0
        for end, length in automaton.iter(text):
            start = end + 1 - length
            if start < read_to or text[start - 1 : start].isalpha():
                continue
            begin = max(read_to, *(text.rfind(mark, read_to, start) + 1 for mark in _CLAUSE_ENDS))
            stop = _CLAUSE_END.search(text, start)
            read_to = stop.start() if stop else len(text)
            total += clause_weight(self._read(m[0]) for m in _WORD.finditer(text, begin, read_to))
        return 1.0, float(np.log1p(total)), float(np.log1p(100 * total / (1 + text.count(" "))))

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.coefficients, -30, 30)))


def _word_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and clean texts that contain each word or stem (``*`` at its end)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for b in batches:
            for text, toxic in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words = set(_WORD.findall(text.lower()))
                counts[toxic].update(words | {f"{w[:n]}*" for w in words for n in _STEM_LENGTHS if len(w) >= n})
        terms = list(counts[1])  # what no toxic text has cannot be an insult
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in (counts[1], counts[0]))],
            names=["term", "toxic", "clean"],
        )
        rest = [t for t in counts[0] if t not in counts[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rest, pa.string()), pa.array([0] * len(rest), pa.int64()), pa.array([counts[0][t] for t in rest], pa.int64())],
            names=["term", "toxic", "clean"],
        )

    return labelled.mapInArrow(counted, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _fit(features: np.ndarray, toxic: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    w = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (toxic - p) - 0.1 * w
        w = w + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(w)), gradient)
    return w


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, least_odds: float = 12.0) -> Model:
    """Learn insults and the score from labelled texts, at most about ``max_texts`` of them.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The texts are chosen by a hash of their
    content, each distinct text once, so copies add no evidence.  A word or stem is learned if its odds in
    toxic texts are ``least_odds`` times those in others even when its count is read
    cautiously.  Without toxic and clean texts the built-in lexicon is used as it is.
    """
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = docs.where("text is not null").select("doc_id", "text").join(marks, "doc_id")
    share = min(1.0, max_texts / max(1, marks.count()))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    chosen = chosen.groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    model = Model(dict.fromkeys(INSULTS, 1.0), {})
    classes = {row["toxic"]: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    if len(classes) == 2:
        odds = ((F.col("toxic") - F.sqrt("toxic")) / classes[1]) / ((F.col("clean") + 0.5) / classes[0])
        found = _word_counts(chosen).withColumn("odds", odds).where((F.col("toxic") >= 3) & (F.col("odds") >= least_odds))
        learned = found.select("term").toPandas()  # words of the chosen texts
        for term in learned["term"]:
            (model.stems if term.endswith("*") else model.words)[term.rstrip("*")] = 1.0
        table = chosen.mapInArrow(_featured(model), "toxic int, f array<double>").toPandas()
        model.coefficients = _fit(np.stack(table["f"]), table["toxic"].to_numpy(float))
    chosen.unpersist()
    return model


def _featured(model: Model):
    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for b in batches:
            rows = [model.features(t.as_py(), automaton) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays(
                [b.column("toxic"), pa.array(rows, pa.list_(pa.float64()))], names=["toxic", "f"]
            )

    return featured


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every whole text.

    A null text is scored as an empty one, which has no clause to weigh.  Every row gives a
    row; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for b in batches:
            rows = np.array([model.features(t.as_py() or "", automaton) for t in b.column(1)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(rows))], names=["doc_id", "score"])

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(scored, "doc_id long, score double")
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
