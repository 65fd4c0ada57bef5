"""Prepare a text corpus for training: filter, remove copies and test passages, and batch.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and
returns the documents it keeps with all of their columns; the last returns
batches. ``run`` applies them to the folder's ``documents`` and stores each
stage's result in the cluster's shared folder, so that later stages read it
back instead of repeating earlier work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge import storage
from ridegauge.llm import decontamination, length_buckets, quality_classifier, quality_rules, simhash
from ridegauge.llm.checkpoints import stored
from ridegauge.llm.queries import quality_model, vocabulary
from ridegauge.sources.tables import read_table


def quality_rules_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the length and repetition rules and read like trusted ones."""
    trusted = quality_rules.trusted_documents(read_table(spark, folder, "labels"))
    return quality_rules.kept(docs, quality_rules.gram_weights(docs, trusted))


def quality_classifier_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier good than bad.

    The model learns from the labelled documents of the whole corpus: few bad ones pass the
    quality rules, so those that reach this stage would teach it little about them.
    """
    model = quality_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return docs.where(quality_classifier.score(model, F.col("text")) >= 0.5)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as one column ``doc``, with a digest of its id and text as ``key``: the same on every read, and never null."""
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("doc_id", "text")]
    return docs.select(F.md5(F.concat_ws("\n", *text)).alias("key"), F.struct("*").alias("doc"))


def near_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    rows = _keyed(docs)
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "key", "doc.doc_id", "doc.text")
    groups = simhash.near_duplicates(numbered, "row", also=["key", "doc_id"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    chosen = groups.groupBy("component_id").agg(first.alias("first")).select("first.key")
    # Rows that repeat both id and text share their key, so one of them is left over.
    return rows.join(chosen.hint("merge"), "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage, whether or not they have an id."""
    rows = _keyed(docs)
    found = decontamination.contamination(rows.select(F.col("key").alias("doc_id"), "doc.text"), read_table(spark, folder, "benchmark"))
    # Stored, so that Spark knows how few they are before it decides whether to shuffle all texts.
    contaminated = stored(found.where("n_hit > 0").select(F.col("doc_id").alias("key")).distinct())
    return rows.join(contaminated, "key", "left_anti").select("doc.*")


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All remaining text in batches of similar length."""
    return length_buckets.batches(docs, vocabulary())


STAGES = [
    ("quality rules", quality_rules_stage),
    ("quality classifier", quality_classifier_stage),
    ("near-duplicates", near_dedup_stage),
    ("decontamination", decontamination_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The batches made from the folder's documents."""
    out = f"{storage.shared_dir(spark)}/ridegauge/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
