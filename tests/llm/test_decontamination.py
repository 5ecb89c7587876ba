import random
import re

from pyspark.sql import functions as F

from fleetlake.llm.decontamination import anchors, drop_contaminated, find_contamination, find_windows, index_documents, item_windows

from .rows import SCHEMA, documents, with_clashing_columns


def words(text):
    ascii_lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower)


def brute_force(text, items, size):
    listed, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            window = w[i : i + size]
            for k in range(len(listed) - len(window) + 1):
                if listed[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item_id))
    return len(listed), len(hit), sorted(found)


def test_equals_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["the", "of", "a", "The", "É", "é", "x1", "rare", "tree"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "--", "\n"]) for _ in range(n))
    items = [(1, text(8)), (2, text(3)), (3, None), (4, ""), (5, "?!"), (6, "the"), (2, text(5))]
    texts = [text(rng.randint(0, 60)) for _ in range(60)] + [None, "", "THE", items[0][1] * 3, "zz " + items[0][1]]
    docs = with_clashing_columns(documents(spark, texts))
    docs = docs.union(docs.where("doc_id = 3"))
    benchmark = spark.createDataFrame([(*i, "own") for i in items], "item_id long, text string, window string")
    found = find_contamination(docs, benchmark, window=5).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == brute_force(texts[r.doc_id - 1], items, 5)
        assert r.contaminated == (r.n_hit > 0) and r.n_items == len(r["items"])
    clean = drop_contaminated(docs, benchmark, window=5)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in found if not r.contaminated}
    assert find_contamination(spark.createDataFrame([], SCHEMA), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_proximity_finds_other_orders(spark):
    docs = documents(spark, ["now red blue green tea", "red tea", "green red blue"])
    windows = item_windows(spark.createDataFrame([(1, "red green blue")], "item_id long, text string"), 3)
    anchored = anchors(windows, windows.select(F.explode("window").alias("term")).withColumn("count", F.lit(1)))
    found = find_windows(index_documents(docs, anchored, 3), anchored, near=True).collect()
    assert {(r.doc_id, r.exact) for r in found} == {(1, False), (3, False)}


def test_near_passages_stand_beside_exact_ones(spark):
    docs = documents(spark, ["now red blue green tea", "red tea", "a red green blue b", "one two, blue green red", None])
    benchmark = spark.createDataFrame([(1, "red green blue"), (2, "one two")], "item_id long, text string")
    found = find_contamination(docs, benchmark, window=3, near=True).orderBy("doc_id").collect()
    assert [r["items"] for r in found] == [[], [], ["1"], ["2"], []]
    assert [r.near_items for r in found] == [["1"], [], [], ["1"], []]
    assert [r[:-1] for r in found] == [tuple(r) for r in find_contamination(docs, benchmark, window=3).orderBy("doc_id").collect()]
