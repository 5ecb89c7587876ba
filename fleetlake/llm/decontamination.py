"""Benchmark decontamination with a positional inverted index.

Every benchmark item is split into windows of consecutive words.  The rarest word of each
window in the corpus is its anchor.  The index stores, for each place where an anchor word
stands in a document, the term, the document, the position and the words around it.  A
window is then looked up through its anchor alone: subtracting the anchor's offset from a
posting's position gives the place where the window would start, and the other words are
compared there in place.  Frequent words are looked up only for windows without a rare
one.  The same postings answer proximity searches: windows whose words all stand
close together in another order.

Everything is built from native expressions; membership tests on hashed terms (``term_sets``)
pick the postings before any row is made of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.term_sets import bit_set, bucket, contains

BUCKET_BITS = 18
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased: everything between ASCII characters other than letters and digits."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id`` and ``window`` (its words) for each run of ``size`` words; a shorter item is one window."""
    listed = items.select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return listed.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("window")).distinct()


def _corpus_counts(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """How often each word of the windows occurs in all documents."""
    terms = windows.select(F.explode("window").alias("term")).distinct()
    wanted = bit_set(terms.select(bucket(F.col("term"), BUCKET_BITS)), BUCKET_BITS)
    met = F.filter(words(F.col("text")), lambda w: contains(wanted, bucket(w, BUCKET_BITS)))
    counts = docs.select(F.explode(met).alias("term")).groupBy("term").count()
    return terms.join(counts, "term", "left").fillna(0, "count")


def anchors(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds to each distinct window its rarest word ``term`` and that word's ``offset``."""
    placed = windows.select("window").distinct().select("window", F.posexplode("window").alias("offset", "term"))
    rarest = F.min(F.struct("count", "offset", "term")).alias("a")
    return placed.join(counts, "term").groupBy("window").agg(rarest).select("window", "a.term", "a.offset")


def index_documents(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """One row per document with its ``n_words`` and ``postings`` of the given ``terms``.

    A posting is ``(term, position, before, context)``: the words up to ``reach`` on each side,
    ``before`` of them ahead of the term.  Terms are chosen by hash, so a few postings of other
    terms may be among them.
    """
    wanted = bit_set(terms.select(bucket(F.col("term"), BUCKET_BITS)), BUCKET_BITS)
    listed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    hits = F.filter(
        F.transform("w", lambda w, i: F.when(contains(wanted, bucket(w, BUCKET_BITS)), i)), lambda i: i.isNotNull()
    )

    def posting(i: Column) -> Column:
        before = F.least(i, F.lit(reach))
        return F.struct(
            F.get("w", i).alias("term"),
            i.alias("position"),
            before.alias("before"),
            F.slice("w", i - before + 1, before + reach + 1).alias("context"),
        )

    return listed.select("doc_id", "text_hash", F.size("w").cast("long").alias("n_words"), F.transform(hits, posting).alias("postings"))


def find_windows(index: DataFrame, anchored: DataFrame, near: bool = False) -> DataFrame:
    """Places where windows occur: ``doc_id``, ``text_hash``, ``window``, ``start`` and ``end`` (exclusive).

    With ``near``, also places where all distinct words of a window stand within its anchor's
    context in any order; ``exact`` tells them apart.
    """
    postings = index.select("doc_id", "text_hash", F.explode("postings").alias("p")).select("doc_id", "text_hash", "p.*")
    first = F.col("before") - F.col("offset")
    phrase = F.when(first >= 0, F.slice("context", F.greatest(first, F.lit(0)) + 1, F.size("window"))) == F.col("window")
    found = postings.join(anchored, "term").withColumn("exact", F.coalesce(phrase, F.lit(False)))
    close = F.size(F.array_except("window", "context")) == 0
    start = (F.col("position") - F.col("offset")).cast("long")
    return found.where(F.col("exact") | close if near else F.col("exact")).select(
        "doc_id", "text_hash", "window", start.alias("start"), (start + F.size("window")).alias("end"), "exact"
    )


def _covered(places: DataFrame) -> DataFrame:
    """Number of distinct words of each document inside the places."""
    row = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    reached = F.max("end").over(row.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(reached, "start")), F.lit(0))
    return places.withColumn("fresh", fresh).groupBy("doc_id", "text_hash").agg(F.sum("fresh").alias("n_hit"))


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_hash == b.text_hash)


def _items(places: DataFrame, windows: DataFrame, name: str) -> DataFrame:
    """Sorted ids of the items whose windows occur at the places of each document."""
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias(name)
    return places.select("doc_id", "text_hash", "window").join(windows, "window").groupBy("doc_id", "text_hash").agg(ids)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: bool = False) -> DataFrame:
    """Judge every document by the benchmark passages it contains.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window of an item), ``n_items``, ``items`` (their sorted ids, as strings) and
    ``contaminated``.  Null and empty texts have no words; items without words match
    nothing; every row gives a row, and rows with equal id and text get equal answers.
    Columns besides ``doc_id``, ``item_id`` and ``text`` are ignored.

    With ``near``, also returns ``near_items``: the sorted ids of further items, of which all
    words of a window stand close together, in another order or with others between.
    """
    windows = stored(item_windows(benchmark, window), "windows")
    anchored = stored(anchors(windows, _corpus_counts(docs, windows)), "anchors")
    index = stored(index_documents(docs, anchored, window - 1), "postings")
    places = stored(find_windows(index, anchored, near).distinct(), "places")
    close, places = places.where(~F.col("exact")), places.where("exact")
    covered = _covered(places.select("doc_id", "text_hash", "start", "end").distinct())
    items = _items(places, windows, "items")
    found = covered.join(items, _same_row(covered, items)).select(covered.doc_id, covered.text_hash, "n_hit", "items")
    judged = index.join(found, _same_row(index, found), "left")
    judged = judged.select(
        index.doc_id,
        index.text_hash,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
    if not near:
        return judged
    close = _items(close, windows, "near_items").select(F.col("doc_id").alias("near_id"), F.col("text_hash").alias("near_hash"), "near_items")
    same = judged.doc_id.eqNullSafe(close.near_id) & (judged.text_hash == close.near_hash)
    further = F.array_except(F.coalesce("near_items", F.array().cast("array<string>")), "items")
    return judged.join(close, same, "left").withColumn("near_items", further).drop("near_id", "near_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    leaks = find_contamination(docs, benchmark, window).where("contaminated").select("doc_id", "text_hash").distinct()
    same = docs.doc_id.eqNullSafe(leaks.doc_id) & (F.xxhash64(docs.text) == leaks.text_hash)
    return docs.join(leaks, same, "left_anti")
