import hashlib
import random

from pyspark.sql import functions as F

from fleetlake.llm import fingerprints

from .rows import SCHEMA, documents, sentence, with_clashing_columns


def test_edits_stay_nearer_than_other_texts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_ROWS_PER_PART", 50)
    rng = random.Random(6)
    words = [f"wörd{i}" for i in range(400)]
    texts = [sentence(rng, words, rng.randint(20, 60)) for _ in range(200)] + [None, "", "é", "one two", "one two"]
    docs = with_clashing_columns(documents(spark, texts))
    found = fingerprints.fingerprint_stability(docs).toPandas().sort_values("doc_id")
    full = [t or "" for t in texts]
    for row, text, after in zip(found.itertuples(), full, full[1:] + full[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found.fingerprint.iloc[-1] == found.fingerprint.iloc[-2] and found.near_next.iloc[-2] == 1
    assert found.near_edited.between(0, 1).all() and found.near_next.between(0, 1).all()
    assert found.near_edited[:200].mean() > 3 * found.near_next[:200].mean()


def test_repeated_and_missing_ids(spark):
    rows = [(None, "aaaa", "en", "s", 4), (5, "bbbb", "en", "s", 4), (5, "cccc", "en", "s", 4)]
    found = fingerprints.fingerprint_stability(spark.createDataFrame(rows, SCHEMA)).collect()
    digest = {hashlib.sha256(t.encode()).hexdigest() for t in ("aaab", "bbba", "ccca")}
    assert {r.edited_sha256 for r in found} == digest and len(found) == 3
    assert fingerprints.fingerprint_stability(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_and_common_words_leave_edits_near(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    copied = sentence(rng, words, 80)
    others = [sentence(rng, words, 80) for _ in range(200)]
    common = [sentence(rng, words[:30], 25) for _ in range(40)]  # none of their words is in the band
    texts = [t for i, other in enumerate(others) for t in (other, copied)[: 1 + i % 2]] + common
    found = fingerprints.fingerprint_stability(documents(spark, texts)).toPandas().sort_values("doc_id")
    assert (found.near_edited > 0).all()
    assert found.near_edited.mean() > 3 * found.near_next[: len(texts) - len(common)].mean()


def test_copies_do_not_change_the_lexicon(spark):
    rng = random.Random(13)
    texts = [sentence(rng, [f"w{i}" for i in range(2000)], 40) for _ in range(100)]
    once, often = (documents(spark, texts + texts[:1] * n) for n in (0, 100))
    held = [spark.range(1).select(fingerprints.lexicon(docs)).first()[0] for docs in (once, often)]
    assert held[0] == held[1] and any(held[0])


def test_texts_around_the_size_of_a_level_compare(spark):
    rng = random.Random(14)
    words = [f"w{i}" for i in range(20000)]
    pairs = []
    for n in [*range(56, 76), *range(240, 280, 2), 1000, 4000] * 8:
        text = rng.sample(words, n)
        pairs.append((" ".join(text), " ".join(text[: n - n // 20] + rng.sample(words, n // 20 + 2))))
    none = F.array(F.lit(0).cast("long"))  # no lexicon term, so all terms count
    prints = (fingerprints.fingerprint(F.col(c), none).alias(c) for c in "ab")
    table = spark.createDataFrame(pairs, "a string, b string").select(*prints)
    assert table.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).where("near = 0").count() == 0
