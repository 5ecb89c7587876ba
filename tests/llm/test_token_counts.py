import os
import random

from sentencepiece import SentencePieceProcessor

from fleetlake.llm.token_counts import MergeCounter, count_tokens

from .rows import ODD_TEXTS, SCHEMA, documents, with_clashing_columns

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=FILE)
    counted = count_tokens(with_clashing_columns(documents(spark, ODD_TEXTS)), FILE, limit=100).toPandas().set_index("doc_id")
    for doc_id, text in enumerate(ODD_TEXTS, 1):
        want = len(library.encode(text or ""))
        row = counted.loc[doc_id]
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (want, len((text or "").encode()), want > 100), text
    assert count_tokens(spark.createDataFrame([], SCHEMA), FILE).count() == 0


def test_random_strings():
    library, counter, rng = SentencePieceProcessor(model_file=FILE), MergeCounter(FILE), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("aaabbc  \n.éthing▁日😀") for _ in range(rng.randint(1, 25)))
        assert counter.count(text) == len(library.encode(text)), text
