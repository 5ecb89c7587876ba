import random

import numpy as np
import pytest

from fleetlake.llm import language
from fleetlake.llm.language import BUCKETS, identify_languages, train_profiles, trigram_counts, trigrams

from .rows import SCHEMA, documents


def test_one_letter_is_enough(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", "s", 0), (2, "der hund und die katze", "de", "s", 0)], SCHEMA)
    texts = ["A.", "é", "1 b 2", "...", "", None, "12"]
    found = identify_languages(documents(spark, texts), train_profiles(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [False] * 3 + [True] * 4


@pytest.mark.parametrize("block", [1, 7, 50])
def test_blocks_of_a_long_text_change_nothing(monkeypatch, block):
    rng = random.Random(block)
    text = "".join(rng.choice("abcé  .1ß") for _ in range(400))
    whole = np.bincount(trigrams(text), minlength=BUCKETS)
    monkeypatch.setattr(language, "_BLOCK", block)
    features, counts = trigram_counts(text)
    assert (np.bincount(features, counts, BUCKETS) == whole).all()


def test_every_letter_is_the_middle_of_one_trigram():
    for text, n in {"A.": 1, "ab c": 3, " a1b ": 2, "": 0, "--": 0, "Éa": 2}.items():
        assert len(trigrams(text)) == n, text
