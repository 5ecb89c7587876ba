"""The corpus operators applied to whole tables: functions of ``(spark, tables_dir)``.

Tokenizer files are found in the folder that the environment variable ``TOKENIZER_DIR``
names; every worker needs them under the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (
    decontamination,
    fingerprints,
    hard_negatives,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)
from fleetlake.sources.tables import read_table

SHARDS = 24
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Notices whose places are counted, with their labels.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """A quarter of the documents, by id, that no model learns from."""
    return F.pmod(F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)), F.lit(4)) == 2


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal size in bytes."""
    placed = sharding.shard_by_size(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I-Match fingerprint of every document, beside those of an edited copy and of the next document."""
    return fingerprints.fingerprint_stability(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage of ten words or more."""
    found = decontamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    digest = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by co-trained content and metadata classifiers."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.train_profiles(docs.where(~_held_out()))
    return language.identify_languages(docs.drop("lang"), profiles).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "lang_shares"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with labels learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs.where(~_held_out()), read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document states, and the places of the base notices."""
    docs = read_table(spark, tables_dir, "documents")
    found = licenses.scan_licences(docs, {**licenses.NOTICES, **BASE_NOTICES})
    base = F.filter("notices", lambda n: n["phrase"].isin(list(BASE_NOTICES)))
    base_labels = F.array_sort(F.array_distinct(F.transform("base", lambda n: n["label"])))
    starts = F.transform("base", lambda n: n["start"])
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.array_size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, "labels")), ",").alias("labels"),
        F.col("restriction").alias("score"),
        "notices",
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for a hundredth of the vectors; every seventh label is moved on by one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the 16 leading components; a deviation beyond 64 bits is null."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long")
    )
