import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm.packing import best_cuts, pack_documents

from .rows import ODD_TEXTS, SCHEMA, documents, with_clashing_columns

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cuts_are_the_best():
    rng = random.Random(5)
    for _ in range(50):
        window = 10
        positions = [0]
        while len(positions) < 9:
            positions.append(positions[-1] + rng.randint(1, 6))
        penalties = [float(rng.choice([0, 1, 5])) for _ in positions]

        def cost(cuts):
            return sum(window - (b - a) for a, b in zip(cuts, cuts[1:])) + sum(penalties[positions.index(c)] for c in cuts[1:])

        inner = positions[1:-1]
        choices = (
            [0, *(p for i, p in enumerate(inner) if mask >> i & 1), positions[-1]] for mask in range(1 << len(inner))
        )
        least = min(cost(c) for c in choices if all(b - a <= window for a, b in zip(c, c[1:])))
        assert cost(best_cuts(positions, penalties, window)) == pytest.approx(least)


@pytest.mark.parametrize("window", [64, 2048])
def test_every_token_is_in_one_piece(spark, window):
    docs = with_clashing_columns(documents(spark, ODD_TEXTS)).repartition(2)
    pieces = pack_documents(docs, FILE, window=window).toPandas()
    tokenizer = Tokenizer.from_file(FILE)
    for doc_id, text in enumerate(ODD_TEXTS, 1):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() <= window


def test_little_padding_and_empty_table(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["the", "of", "house.", "tree", "run."]) for _ in range(rng.randint(1, 900))) for _ in range(400)]
    pieces = pack_documents(documents(spark, texts).coalesce(1), FILE).toPandas()
    used = pieces.length.sum() / (2048 * pieces.sequence_id.nunique())
    assert used > 0.97
    assert pack_documents(spark.createDataFrame([], SCHEMA), FILE).count() == 0
