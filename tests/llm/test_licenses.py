import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.licenses import NOTICES, evaluate, scan_licences
from fleetlake.llm.queries import BASE_NOTICES, licence_notices

from .rows import ODD_TEXTS, SCHEMA, documents, with_clashing_columns


@pytest.mark.parametrize(
    "expression, labels, restriction",
    [
        ("MIT", {"mit"}, 0.25),
        ("MIT OR GPL-3.0-only AND MPL-2.0", {"mit", "gpl-3", "mpl-2"}, 0.25),
        ("( MIT OR GPL-3.0-only ) AND MPL-2.0", {"mit", "gpl-3", "mpl-2"}, 0.5),
        ("GPL-2.0-or-later WITH Classpath-exception-2.0 AND MIT", {"gpl-2", "mit"}, 0.5),
        ("( MIT AND", {"mit"}, 0.25),
        ("MIT AND ( OR", {"mit"}, 0.25),
        ("( ( MIT OR GPL-3.0", {"mit", "gpl-3"}, 0.25),
        ("MIT ) AND GPL-3.0", {"mit"}, 0.25),
        ("CC-BY-NC-4.0 for all files", {"cc-by-nc"}, 1.0),
        ("LicenseRef-Own OR Apache-2.0", {"licenseref-own", "apache-2"}, 0.25),
    ],
)
def test_expressions(expression, labels, restriction):
    assert evaluate(iter(expression.split())) == (labels, restriction)


def test_expressions_against_python():
    """Random expressions have the value that Python gives them, with & and | as max and min."""
    rng = random.Random(2)
    levels = {"CC0-1.0": 0, "MIT": 1, "MPL-2.0": 2, "GPL-3.0": 3, "CC-BY-NC-4.0": 4}

    class Level(int):
        __and__ = lambda a, b: Level(max(int(a), int(b)))
        __or__ = lambda a, b: Level(min(int(a), int(b)))

    def expression(depth):
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(list(levels))
        inner = f"{expression(depth - 1)} {rng.choice(['AND', 'OR'])} {expression(depth - 1)}"
        return f"( {inner} )" if rng.random() < 0.5 else inner

    for _ in range(300):
        text = expression(4)
        python = " ".join(f"Level({levels[t]})" if t in levels else {"AND": "&", "OR": "|"}.get(t, t) for t in text.split())
        assert evaluate(iter(text.split()))[1] == int(eval(python, {"Level": Level})) / 4, text


def test_no_licence():
    assert evaluate(iter(["AND", "MIT"])) is None
    assert evaluate(iter([])) is None


def test_texts(spark):
    texts = {
        "/* SPDX-License-Identifier: (MIT OR GPL-2.0-only) */\nint x;": (["gpl-2", "mit"], 0.25),
        "License-Expression = \"Apache-2.0 AND CC-BY-4.0\"\nMIT": (["apache-2", "cc-by"], 0.25),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], 1.0),
        "GNU General Public License, version 3.": (["gpl-3"], 0.75),
        "SPDX-License-Identifier: \n": ([], 0.0),
        "SPDX-License-Identifier": ([], 0.0),
        "emit license": ([], 0.0),
        None: ([], 0.0),
    }
    found = scan_licences(with_clashing_columns(documents(spark, list(texts)))).orderBy("doc_id").collect()
    assert [(r.labels, r.restriction) for r in found] == list(texts.values())
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_places_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(4)
    parts = ["Under the", "MIT", "license", "cc-by", "NC", "cc", "by", "é", "Apache License, Version 2", "x\n", "K", "K"]
    texts = [*ODD_TEXTS, *(" ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(200)), "cc by nc " * 5000]
    monkeypatch.setattr("fleetlake.llm.queries.read_table", lambda *_: documents(spark, texts))
    found = {r.doc_id: r for r in licence_notices(spark, "").collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts, 1):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (i, label)
            for phrase, label in BASE_NOTICES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        row = found[doc_id]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places)), text
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_repeated_rows_are_scanned_each(spark):
    docs = documents(spark, ["Released under the MIT License."])
    assert scan_licences(docs.union(docs), NOTICES).select(F.explode("labels")).count() == 2
