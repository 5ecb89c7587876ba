"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one pass over the
words of a text.  What follows a tag is a licence expression such as ``(MIT OR GPL-2.0) AND
CC-BY-4.0``; a shunting-yard parser evaluates it.  The answer is the licences named and how
much the terms restrict reuse: all of several notices hold, the user may choose between
sides of an ``or``, and an exception after ``with`` loosens the licence before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Notice phrases in plain words, and the licence that each one states.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "redistributions in binary form must reproduce the above copyright notice": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Words of the tags that introduce a licence expression.
TAGS = ("spdx license identifier", "license expression")

#: How much the licences of a family restrict reuse; families not listed count as 1.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.25, "apache": 0.25, "bsd": 0.25, "isc": 0.25, "zlib": 0.25, "cc-by": 0.25,
    "lgpl": 0.5, "mpl": 0.5, "epl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.75, "agpl": 0.75,
}
#: What an exception takes off the restriction of its licence.
EXCEPTION = 0.25

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_EXPRESSION_START = re.compile(rb"[\"' \t]*[:=]?[\"' \t]*")
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?)")
_BINDS = {"or": 1, "and": 2, "with": 3}

SCHEMA = (
    "doc_id long, n_words long, notices array<struct<start: long, phrase: string, label: string>>, "
    "labels array<string>, restriction double"
)
_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("notices", pa.list_(pa.struct([("start", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]))),
        ("labels", pa.list_(pa.string())),
        ("restriction", pa.float64()),
    ]
)


def licence_label(identifier: str) -> str:
    """Short label of a licence identifier: ``Apache-2.0`` is ``apache-2``, ``GPL-3.0-only`` is ``gpl-3``."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    if label.startswith("cc"):
        return re.sub(r"-\d+(\.\d+)*$", "", label)
    return re.sub(r"\.0$", "", label)


def restriction(label: str) -> float:
    """How much a licence restricts reuse, from 0 (not at all) to 1."""
    family = re.sub(r"-\d.*$", "", label)
    return RESTRICTION.get(label, RESTRICTION.get(family, 1.0))


def evaluate(tokens: Iterator[str]) -> tuple[set[str], float] | None:
    """Labels and restriction of the licence expression that ``tokens`` begin with.

    Reads as far as the tokens form an expression; unclosed brackets end with it.  None
    when they start with no licence.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []  # operators and opening brackets

    def apply() -> None:
        operator = waiting.pop()
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], max(left[1] - EXCEPTION, 0.0)))
        else:
            values.append((left[0] | right[0], (min if operator == "or" else max)(left[1], right[1])))

    operand_next = True
    for token in tokens:
        name = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif name in _BINDS or token == ")":
                break
            else:
                label = licence_label(token)
                values.append(({label}, restriction(label)))
                operand_next = False
        elif token == ")":
            if "(" not in waiting:
                break
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif name in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[name]:
                apply()
            waiting.append(name)
            operand_next = True
        else:
            break
    if operand_next:  # an operator or bracket without its right side
        while waiting and (waiting[-1] == "(" or len(values) < 1 + sum(w != "(" for w in waiting)):
            waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else None


def _tokens(text: bytes, at: int) -> Iterator[str]:
    while found := _TOKEN.match(text, at):
        yield found[1].decode()
        at = found.end()


class LicenceScanner:
    """Finds notices and licence expressions in UTF-8 texts."""

    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in [*notices.items(), *((tag, None) for tag in TAGS)]:
            # one byte a character, so that positions are those of the bytes
            self._automaton.add_word(f" {phrase} ".encode().decode("latin-1"), (len(phrase.split()), phrase, label))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str, str]], list[str], float]:
        """Word count, notices as (first word, phrase, label), all labels, and the restriction."""
        lowered = text.lower()  # on bytes: A to Z only
        words = _WORDS.findall(lowered)
        line = b" %b " % b" ".join(words)
        notices, tags, before, counted = [], [], 0, 0
        for end, (length, phrase, label) in self._automaton.iter(line.decode("latin-1")):
            before += line.count(b" ", counted, end)
            counted = end
            if label is None:
                tags.append(before)
            else:
                notices.append((before - length, phrase, label))
        notices.sort(key=lambda n: (n[0], -len(n[1])))
        labels, hardest, reached = set(), 0.0, 0
        for start, phrase, label in notices:
            stop = start + phrase.count(" ") + 1
            if stop > reached:  # a notice inside a longer one states nothing of its own
                labels.add(label)
                hardest, reached = max(hardest, restriction(label)), stop
        if tags:
            matches, passed = _WORDS.finditer(lowered), 0
            for after in tags:
                last_word = next(islice(matches, after - passed - 1, None))
                passed = after
                found = evaluate(_tokens(text, _EXPRESSION_START.match(text, last_word.end()).end()))
                if found:
                    labels |= found[0]
                    hardest = max(hardest, found[1])
        return len(words), notices, sorted(labels), hardest


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Licences that every document states.

    ``notices`` maps phrases (lower-case words, one space apart) to labels.  Words are runs
    of digits, letters and non-ASCII characters.  Returns ``doc_id``, ``n_words``,
    ``notices`` (every place of a phrase, with its first word counted from 0), ``labels``
    (sorted, distinct; also those of licence expressions) and ``restriction``, from 0 (free
    or no licence stated) to 1.  A null text is empty; repeated rows are scanned each; an
    empty table gives no rows; columns besides ``doc_id`` and ``text`` are ignored.
    """
    notices = dict(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(notices)
        for b in batches:
            rows = [scanner.scan(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in b.column(1).cast(pa.binary())]
            found = [[{"start": s, "phrase": p, "label": n} for s, p, n in row[1]] for row in rows]
            columns = [b.column(0), [r[0] for r in rows], found, [r[2] for r in rows], [r[3] for r in rows]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
