"""Corpus jobs over a folder of Parquet tables, one function each.

The folder holds ``documents`` (doc_id, text and more), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.llm import (decontamination, length_buckets, license_scan, neighbours, quality_classifier, quality_rules,
                           simhash, token_alignment, token_counts, url_filter, whitening)
from ridegauge.sources.tables import read_table

#: Hosts and paths with a known answer: (rule, allowed).
URL_RULES = (("org/", True), ("example.org/es/", False), ("example.org/en/1", False), ("com/fr/", True), ("com/de/", False))
TOKEN_LIMIT = 1024


def vocabulary() -> str:
    """The file byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    trusted = quality_rules.trusted_documents(read_table(spark, folder, "labels"))
    return quality_rules.judged(docs, quality_rules.gram_weights(docs, trusted))


def batch_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, cut to the context length, in batches with little padding."""
    return length_buckets.batches(read_table(spark, folder, "documents"), vocabulary())


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and quoted licence texts of every document."""
    return license_scan.license_scan(read_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the trained trees."""
    return url_filter.judged(read_table(spark, folder, "pages"), URL_RULES)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training, to measure accuracy on; one without an id isn't."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    return quality_classifier.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a reader would call a document good, for every document."""
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_classifier.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items they come from."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, for the vocabulary byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    counted = token_counts.token_count(spark, vocabulary(), F.col("text"))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"), counted.alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four components with the largest variance, in standard deviations."""
    found = whitening.whitened(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of byte_bpe_50k.json and piece_bpe_32k.model, in the folder that TOKENIZER_DIR names, align in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.alignment(read_table(spark, folder, "documents"), vocabulary(), pieces)


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
