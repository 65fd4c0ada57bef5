"""Rule-based quality filter with a likelihood ratio of hashed n-grams.

A document is kept when it passes plain rules on length and repetition and
reads like trusted text. For the latter, two multinomials over hashed word
n-grams are estimated, one from trusted documents and one from all documents,
and the mean log ratio of a document's n-grams is held against a threshold.

All work is done by Spark SQL functions. Only the buckets' weights pass
through the driver, and the number of buckets is a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.operators.bit_tables import mark_among

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Mean log ratio from which a document reads like trusted text.
THRESHOLD = -0.1

#: Places whose window equals a neighbour's after sorting by (hash, place).
_REPEATED = """sort_array(transform(filter(ordered, (r, j) ->
    if(j > 0, ordered[j - 1].h = r.h, false) or if(j < size(ordered) - 1, ordered[j + 1].h = r.h, false)), r -> r.i))"""
_COVERED = """aggregate(transform(places, (p, j) ->
    if(j = size(places) - 1, 5, least(5, places[j + 1] - p))), 0L, (n, m) -> n + m)"""


def _runs(hashes: str, n: int) -> str:
    """SQL for the hashes of all runs of ``n`` neighbouring entries."""
    if n == 1:
        return hashes
    shifted = ", ".join(f"slice({hashes}, {k + 1}, greatest(0, size({hashes}) - {n - 1}))" for k in range(n))
    return f"transform(arrays_zip({shifted}), run -> xxhash64(run))"


def _grams(most: int) -> str:
    """SQL for the hashes of all runs of 1 to ``most`` words."""
    return "hashes" if most == 1 else f"concat({', '.join(_runs('hashes', n) for n in range(1, most + 1))})"


def _with_words(docs: DataFrame) -> DataFrame:
    """Each row as one column ``row``, which keeps its columns apart from the working ones, with its text, words and word hashes."""
    return (docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
            .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))))


def _with_statistics(rows: DataFrame) -> DataFrame:
    bare = "text"
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (rows.withColumn("lines", lines)
            .withColumn("windows", F.expr(_runs("hashes", 5)))
            .withColumn("ordered", F.expr("""if(size(array_distinct(windows)) = size(windows), array(),
                sort_array(transform(windows, (h, i) -> struct(h, i))))"""))
            .withColumn("places", F.expr(_REPEATED))
            .withColumn("n_words", F.size("words").cast("bigint"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("bigint"))
            .withColumn("n_symbols", (F.octet_length("text") - F.octet_length(bare)).cast("bigint"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
            .withColumn("n_repeat_words", F.expr(_COVERED)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """``doc_id`` of all documents labelled as good, each once."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()


def _with_trust(docs: DataFrame, trusted: DataFrame, bits: int = 1 << 23) -> tuple[DataFrame, DataFrame]:
    """Every ``text`` with a mark ``trusted``, and the trusted texts that have no mark there.

    Two tables of bits settle most texts where they are read: one of the trusted ids, and one
    of the other ids that pass the first by chance. Only texts that pass both are shuffled, to
    be joined with the trusted ids. The tables keep their size, so in a corpus of many
    millions of documents more texts pass both.
    """
    docs = mark_among(docs.select("doc_id", "text"), trusted, "doc_id", "passes", 1, bits)
    others = docs.where("passes").select("doc_id").join(trusted.hint("merge"), "doc_id", "left_anti")
    docs = mark_among(docs, others, "doc_id", "doubtful", 2, bits)
    joined = docs.where("passes and doubtful").join(trusted.hint("merge"), "doc_id", "left_semi")
    return docs.select("text", F.expr("passes and not doubtful").alias("trusted")), joined.select("text", F.lit(True).alias("trusted"))


@dataclass(frozen=True)
class GramWeights:
    """Log ratio of each bucket's share in trusted documents to its share in all documents."""

    weights: tuple[float, ...]
    gram_words: int


def _bucket_counts(docs: DataFrame, buckets: int, gram_words: int) -> DataFrame:
    """``bucket``, ``n``, its n-grams in all of ``docs``, and ``t``, those in rows marked as ``trusted``."""
    grams = _with_words(docs).select("row.trusted", F.explode(F.expr(_grams(gram_words))).alias("gram"))
    return grams.groupBy(F.expr(f"cast(pmod(gram, {buckets}) as int)").alias("bucket")).agg(
        F.count("*").alias("n"), F.count_if("trusted").alias("t"))


def gram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 17, gram_words: int = 2,
                 prior: float = 10.0) -> GramWeights:
    """Weights of the n-grams of up to ``gram_words`` words from counts over all of ``docs``.

    ``trusted`` has each ``doc_id`` once, as ``trusted_documents`` does. Each bucket starts with ``prior``
    n-grams seen and expected, so rare ones weigh little and a corpus without trusted documents
    has weights of 0.
    """
    every, late = (_bucket_counts(texts, buckets, gram_words) for texts in _with_trust(docs, trusted))
    counts = every.join(late.select("bucket", F.col("t").alias("late")), "bucket", "left").select(
        "bucket", "n", (F.col("t") + F.coalesce("late", F.lit(0))).alias("t")).toPandas()
    expected = counts["t"].sum() * counts["n"] / max(1, counts["n"].sum())
    weights = np.zeros(buckets)
    weights[counts["bucket"]] = np.log((counts["t"] + prior) / (expected + prior))
    return GramWeights(tuple(weights.tolist()), gram_words)


def _judged(docs: DataFrame, model: GramWeights, threshold: float) -> DataFrame:
    weights = F.split(F.lit(",".join(f"{w:.5f}" for w in model.weights)), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda a, h: a + F.get(weights, F.pmod(h, F.lit(len(model.weights))).cast("int")))
    return (_with_statistics(_with_words(docs))
            .withColumn("grams", F.expr(_grams(model.gram_words)))
            .withColumn("log_ratio", F.when(F.size("grams") > 0, total / F.size("grams")).otherwise(0.0))
            .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)))


def judged(docs: DataFrame, model: GramWeights, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: doc_id, the statistics, ``base_failed``, ``kept`` and ``log_ratio``.

    The statistics are the number of words, their characters, signs that markup and spam
    use, lines that repeat an earlier line, and words inside five-word windows that the
    text holds twice or more. Fewer than 10 words, or more than a fifth of them repeated,
    fail. Empty texts and nulls have no words and fail. Other columns are not read.
    """
    rows = _judged(docs.select("doc_id", "text"), model, threshold)
    return rows.select("row.doc_id", *STATISTICS, "base_failed", "kept", "log_ratio")


def kept(docs: DataFrame, model: GramWeights, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all of their columns."""
    # A filter on the row's number can't move below it. Alone, the filter on kept would take a
    # copy of all steps before it along, and work them out again for every word.
    numbered = _judged(docs, model, threshold).select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.where("kept and number >= 0").select("row.*")
