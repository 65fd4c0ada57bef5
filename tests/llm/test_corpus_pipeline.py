"""Each stage's decisions take effect, and the last one keeps all text that reaches it."""

from __future__ import annotations

import os
import sys
from collections import Counter

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
sys.path.insert(0, os.path.dirname(__file__))
import corpus_pipeline
import pytest
import rows
from pyspark.sql import functions as F


def test_stages_keep_columns_and_filter(spark, sf001):
    folder = sf001
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0 and 0 < kept.count() < docs.count()
        docs = kept
    batched = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert batched.select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("stage", [corpus_pipeline.quality_rules_stage, corpus_pipeline.quality_classifier_stage])
def test_quality_stages_judge_texts_whatever_the_ids(spark, sf001, stage):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    unnamed = docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    kept = stage(spark, docs.unionByName(unnamed), sf001).cache()
    texts = [Counter(r.text for r in kept.where(which).select("text").collect()) for which in ("doc_id is null", "doc_id is not null")]
    assert texts[0] == texts[1]
    share = lambda quality: docs.join(labels.where(f"quality = {quality}"), "doc_id", "left_semi")
    good, bad = (kept.join(share(q), "doc_id", "left_semi").count() / share(q).count() for q in (1, 0))
    assert good >= 0.97 and bad <= 0.1


def test_empty_tables_give_no_batches(spark, tmp_dir):
    columns = {"documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
               "labels": "doc_id bigint, quality int, toxic int", "benchmark": "item_id bigint, text string"}
    for name, schema in columns.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = ("".join(f"{word}{i} " for i in range(40)) for word in ("river", "stone", "light", "rain"))
    given = [(5, a), (5, a), (3, a), (None, a), (None, b), (None, b), (7, c), (7, d), (6, d)]
    kept = corpus_pipeline.near_dedup_stage(spark, rows.documents(spark, given), "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 3), (b, None), (c, 7), (d, 6)])


def test_benchmark_passages_are_removed_whatever_the_ids(spark, tmp_dir):
    passage, other = (" ".join(f"{word}{i}" for i in range(20)) for word in ("river", "stone"))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    given = [(None, f"x {passage} y"), (None, other), (4, passage), (4, other), (5, None)]
    kept = corpus_pipeline.decontamination_stage(spark, rows.documents(spark, given), tmp_dir)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, other), (4, other), (5, None)])
