"""The operators of this package applied to whole tables of a folder.

Each function takes ``(spark, sf_dir)`` and reads ``documents``, ``pages``, ``embeddings`` or
``labels`` from ``sf_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm import (byte_bpe, exact_dedup, filter_audit, licences, line_quality, packing, permutation_index, sharding,
                        simhash, toxicity, url_filter)

#: Words in a shingle and the most differing bits of two near duplicates.
SHINGLE, MAX_DISTANCE = 3, 3
#: Documents with at least this score count as toxic.
TOXIC_FROM = 0.3
#: Documents with at least this score count as good.
GOOD_FROM = 0.3
#: Sites and paths that crawls leave out or keep.
LISTED = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary() -> bytes:
    """The multilingual byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth one."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return permutation_index.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the listed sites and paths allow or block each page."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), spark.createDataFrame(LISTED, "rule string, verdict string"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents state, with the sentences that say so."""
    return licences.find_licences(_table(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    return byte_bpe.digests(_table(spark, sf_dir, "documents"), vocabulary())


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of all documents whose labels are kept from fitting."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model fitted on ``docs`` with all labels but the held-out ones."""
    return toxicity.fit(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, and the verdict."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity_model(docs, _table(spark, sf_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity.score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), SHINGLE, MAX_DISTANCE).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_dedup.mark_duplicates(_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of near-equal size, with each document's place in its shard."""
    return sharding.shard_by_size(_table(spark, sf_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 1,024 to 8,192 tokens."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), packing.token_count("text", vocabulary()))


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five document filters removes from each source, in every order of the filters."""
    failures = filter_audit.document_failures(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return filter_audit.removals_by_order(failures, filter_audit.FILTERS, marks=["good", "toxic"])


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, by its lines, and the verdict.

    A fifth of all documents is held out: their labels are kept from fitting.
    """
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    kept_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = line_quality.fit(docs, labels.where(~kept_out))
    return docs.select("doc_id", kept_out.alias("held_out"), line_quality.score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))
