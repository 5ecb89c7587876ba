"""I-Match fingerprints: hashes of a document's telling terms under random lexicons.

Terms that nearly every document has say nothing, and terms that hardly any other has are
mostly noise.  The lexicon keeps the terms whose inverse document frequency lies in a
band between.  It is divided at random into many small lexicons, at several densities, and
a document's sorted distinct terms in each give one hash.  An edit changes only the hashes
of the lexicons that hold an edited term, so the share of equal hashes measures likeness.
Texts with hardly any term in the band are compared by lexicons over all terms instead.
Everything is built from native expressions; terms are counted by hash bucket, so the
lexicon has a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.term_sets import bit_set, bucket, contains

BUCKET_BITS = 20
#: Share of distinct texts that may have a term of the lexicon.
LEAST_SHARE, MOST_SHARE = 1 / 1000, 1 / 20
GROUPS, LEVELS = 16, 6  # lexicons at each density; each level has a quarter of the terms of the one before
_ROWS_PER_PART = 200_000


def _terms(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(text), r"[\s\p{Punct}]+"), "")
    return F.array_distinct(F.transform(words, lambda w: bucket(w, BUCKET_BITS)))


def lexicon(docs: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> Column:
    """Terms whose share of all distinct texts lies in the band, as a constant for ``fingerprint``."""
    every = F.lit(-1).cast("long")  # stands in every text, so its count is the number of texts
    terms = F.array_append(_terms(F.col("text")), every).alias("terms")
    texts = docs.select(F.xxhash64("text").alias("text_hash"), terms).groupBy("text_hash").agg(F.first("terms").alias("terms"))
    counts = stored(texts.select(F.explode("terms").alias("term")).groupBy("term").count(), "term-counts")
    total = counts.where(F.col("term") == every).first()
    n = total["count"] if total else 0
    telling = F.col("count").between(max(2, n * least_share), n * most_share) & (F.col("term") != every)
    return bit_set(counts.where(telling).select("term"), BUCKET_BITS)


def fingerprint(text: Column, members: Column) -> Column:
    """Hashes of the text's terms under random lexicons: of its ``telling`` terms, and of ``all``.

    Each has one 32-bit hash per lexicon (null where the text has none of its terms).  A text
    with fewer lexicon terms than a level has lexicons has no ``telling`` hashes.  A text without
    any term gets one more element in ``all``, a hash of the whole text.
    """
    none = F.array_repeat(F.lit(None).cast("int"), GROUPS * LEVELS)

    def both(terms: Column) -> Column:
        kept = F.filter(terms, lambda t: contains(members, t))
        telling = _bound(kept, lambda k: F.when(F.size(k) >= GROUPS, _hashes(k)))
        every = F.when(F.size(terms) == 0, F.array_append(none, F.hash(text))).otherwise(_hashes(terms))
        return F.struct(telling.alias("telling"), every.alias("all"))

    return _bound(F.sort_array(_terms(text)), both)


def _hashes(terms: Column) -> Column:
    """Hashes of sorted terms at all levels."""
    mixed = F.transform(terms, lambda t: F.xxhash64(t, F.lit(7)))
    return _bound(mixed, lambda m: F.concat(*[_level_hashes(m, 4**level) for level in range(LEVELS)]))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value found once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _level_hashes(terms: Column, thinned: int) -> Column:
    """Hash of the terms in each lexicon of a level, which has one in ``thinned`` of all terms.

    A text with very many terms at a level has nulls there if the next, sparser level fills half its lexicons.
    """

    def one_in(share: int, of: Column) -> Column:
        return F.filter(of, lambda t: t.bitwiseAND(F.lit(share - 1)) == 0) if share > 1 else of

    groups = F.array(*(F.lit(g << 32).cast("long") for g in range(GROUPS)))
    mask = F.lit((GROUPS - 1) << 32)
    crowded = F.array_repeat(F.lit(None).cast("int"), GROUPS)

    def is_crowded(kept: Column) -> Column:
        if thinned == 4 ** (LEVELS - 1):
            return F.lit(False)
        filled = F.size(F.array_distinct(F.transform(one_in(4 * thinned, kept), lambda t: t.bitwiseAND(mask))))
        return (F.size(kept) > 4 * GROUPS) & (filled >= GROUPS // 2)

    def own_hash(kept: Column, group: Column) -> Column:
        own = F.filter(kept, lambda t: t.bitwiseAND(mask) == group)
        return F.nullif(F.hash(own), F.hash(F.array().cast("array<bigint>")))

    return _bound(
        one_in(thinned, terms),
        lambda kept: F.when(is_crowded(kept), crowded).otherwise(
            F.transform(groups, lambda g: own_hash(kept, g))
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1, by telling terms if both texts have enough, else by all terms."""
    enough = a["telling"].isNotNull() & b["telling"].isNotNull()
    return F.when(enough, _equal_share(a["telling"], b["telling"])).otherwise(_equal_share(a["all"], b["all"]))


def _equal_share(a: Column, b: Column) -> Column:
    """Share of equal hashes at the sparsest level that both sides have and at which half the lexicons are in use."""
    whole = F.when(F.array_compact(a) == F.array_compact(b), 1.0).otherwise(0.0)
    result = whole
    for level in range(LEVELS):  # the last that applies wins
        x, y = (F.slice(c, level * GROUPS + 1, GROUPS) for c in (a, b))
        pairs = F.arrays_zip(x.alias("x"), y.alias("y"))
        used = F.size(F.filter(pairs, lambda p: p["x"].isNotNull() | p["y"].isNotNull()))
        same = F.size(F.filter(pairs, lambda p: p["x"] == p["y"]))
        least = GROUPS // 2 if level else 1
        shared = F.exists(x, lambda h: h.isNotNull()) & F.exists(y, lambda h: h.isNotNull())
        result = F.when(shared & (used >= least), same / used).otherwise(result)
    return result


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a short string: equal for equal fingerprints."""
    hashes = F.coalesce(fingerprint["telling"], fingerprint["all"])
    return F.md5(F.concat_ws(",", F.transform(hashes, lambda h: F.coalesce(h.cast("string"), F.lit("-")))))


def following_ids(docs: DataFrame) -> DataFrame:
    """For each distinct ``key`` the next larger one (the smallest after the largest), with ``chars`` of ``key``."""
    keys = docs.groupBy("key").agg(F.max("n_chars").alias("chars"))
    keys = stored(keys, "ids")
    parts = max(1, -(-keys.count() // _ROWS_PER_PART))
    ranged = stored(keys.repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id()), "id-parts")
    firsts = ranged.groupBy("part").agg(F.min("key").alias("first"))  # one row per part
    after = Window.orderBy("part")
    firsts = firsts.select(
        "part", F.coalesce(F.lead("first").over(after), F.min("first").over(Window.partitionBy())).alias("next_part")
    )
    inside = F.lead("key").over(Window.partitionBy("part").orderBy("key"))
    return (
        ranged.withColumn("inside", inside)
        .join(F.broadcast(firsts), "part")
        .select("key", "chars", F.coalesce("inside", "next_part").alias("next_key"))
    )


def fingerprint_stability(docs: DataFrame, replaced: int = 4) -> DataFrame:
    """Fingerprint every text and an edited copy, to see how edits and other texts compare.

    The edited copy has its last ``1 / replaced`` of characters exchanged for the first as
    many (or all) of the next document by ascending ``doc_id``; the last document takes them
    from the first.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text counts as empty;
    a missing id comes before all others; of rows with the same id, the one whose text sorts
    first is the next document of the id before; columns besides ``doc_id`` and ``text`` are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("key"), text.alias("text"))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    members = lexicon(docs)
    order = following_ids(docs)
    needs = order.select(F.col("next_key").alias("key"), F.col("key").alias("for_key"), F.floor(F.col("chars") / replaced).alias("need"))
    own = docs.withColumn("parts", fingerprint(F.col("text"), members))
    # ``following`` keeps all columns of ``own``, so that the texts are shuffled once for both joins
    start = F.expr("substring(text, 1, cast(need as int))").alias("start")
    following = (
        own.join(needs, "key")
        .select(F.col("for_key").alias("key"), F.struct(start, "parts", "n_chars", "doc_id").alias("next"))
        .groupBy("key")
        .agg(F.min("next").alias("next"))
    )
    cut = F.floor(F.col("n_chars") / replaced).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), F.substring("next.start", F.lit(1), cut)
    )
    both = own.join(following, "key").select("doc_id", "n_chars", "parts", "next", edited.alias("edited"))
    both = both.withColumn("edited_parts", fingerprint(F.col("edited"), members))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("parts")).alias("fingerprint"),
        as_text(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        likeness(F.col("parts"), F.col("next.parts")).alias("near_next"),
    )
