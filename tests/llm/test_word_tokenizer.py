"""The remembered words of packing against the tokenizer itself, on texts with awkward letters and marks."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("cached_words", [600_000, 3])
def test_ids_equal_the_tokenizers(monkeypatch, cached_words):
    monkeypatch.setattr(packing, "_CACHED_WORDS", cached_words)
    ours, library, rng = packing.WordTokenizer(FILE), Tokenizer.from_file(FILE), random.Random(1)
    letters = ["GEMİ", "İ", "deniz", "“", "”", ",", ".", "!?", "'s", "é", "̇", "É", "ß", "Σ", "ς", " ", " ", "\n", "7", "日", "ab", "x" * 70]
    texts = ["GEMİ, “deniz”", *("".join(rng.choice(letters) for _ in range(rng.randint(1, 12))) for _ in range(4000))]
    for text in texts:
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
