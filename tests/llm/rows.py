"""Small tables for the corpus tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that operators use inside; a table may bring its own under these names.
CLASHING = ["bits", "key", "part", "row", "start", "term", "window", "score", "node", "component", "content_view"]


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n)) + "."


def documents(spark, texts, first_id=1):
    """One row per text, with ascending ids."""
    rows = [(first_id + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(df):
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit("own") for name in CLASHING})


ODD_TEXTS = [
    None, "", " ", "\n", "one", "one", "a  b", "  x", "y  ", "a\n\nb", " \n x", "x \ny", "Σας ΑΣ", "<|endoftext|> a",
    "<s> </s> <0x0A> hi", "日本語 テキスト😀", "\ta\r\n b\x1cc\xa0d", "▁▁a▁ b", "don't I'M", "...a!?!", "é É ñ", "word, " * 3000,
]
