"""Allow or block URLs by host rules and, where no rule fits, by boosted trees.

The trees see lexical features only: lengths, path depth, shares of digits,
entropy, numbers of parameters, and how often URLs under the same host suffix
were blocked. They are trained on URLs whose label is known, such as those
that a rule decides. All work is done by Spark SQL functions and Spark's own
machine-learning library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.checkpoints import saved

FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "digits", "hyphens", "parameters",
            "entropy", "suffix_blocked", "suffix_urls")


def host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host_: Column, path_: Column, rules: Sequence[tuple[str, bool]]) -> Column:
    """(rule, allow) of the longest rule for a host and path; null when none fits.

    A rule such as ``example.org/en/`` holds for its host and all subdomains when the path
    starts with the rule's own. Of equal rules, one that blocks goes first.
    """
    out = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule, allow in sorted(rules, key=lambda r: (len(r[0]), not r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host_ == name) | host_.endswith("." + name)) & path_.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(allow).alias("allow"))).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits per character."""
    chars = F.split(text, "")
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)
    return F.aggregate(F.array_distinct(F.array_remove(chars, "")), F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c)))


def with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the lexical features and ``suffix``, the last part of the host."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    number = lambda pattern, text=url: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.select(
        "*", F.length(url).cast("double").alias("url_length"), F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"), number("/", F.col("path")).alias("depth"),
        number(r"\.", F.col("host")).alias("host_labels"), (number("[0-9]") / size).alias("digits"),
        number("-").alias("hyphens"), number("[?&]").alias("parameters"), _entropy(url).alias("entropy"),
        F.substring_index("host", ".", -1).alias("suffix"))


def judged(pages: DataFrame, rules: Sequence[tuple[str, bool]], sample_rows: int = 20_000, rounds: int = 10) -> DataFrame:
    """One row per row of ``pages``: page_id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The trees learn from at most ``sample_rows`` URLs that a rule decides, the first in the
    order of a hash of the URL; the statistics of host suffixes come from all of these. When
    rules decide no URL, or all alike, other URLs get the verdict that rules give, or allow.
    Null URLs and those without ``://`` have an empty host and path and are judged like any
    other. Other columns are not read.
    """
    urls = (pages.select("page_id", F.col("url").cast("string").alias("url"))
            .withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
            .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    rows = with_features(urls).withColumn("label", F.when(F.col("fit.allow"), 0.0).when(~F.col("fit.allow"), 1.0))
    known = rows.where("fit is not null")
    suffixes = known.groupBy("suffix").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"), F.log1p(F.count("*")).alias("suffix_urls"))
    rows = rows.join(suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_urls": 0.0})
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    chosen = rows.where("label is not null").orderBy(F.xxhash64("url"), "url", "page_id").limit(sample_rows)
    # Saved, as the trees read it many times.
    sample = vectors.transform(saved(chosen.select("label", *FEATURES)))
    seen = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(seen) == 2:
        model = GBTClassifier(maxIter=rounds, maxDepth=4, seed=7).fit(sample.select("features", "label"))
        scored = model.transform(vectors.transform(rows)).withColumn("block_score", vector_to_array("probability")[1])
    else:
        scored = rows.withColumn("block_score", F.lit(max(seen, default=0.0)))
    allow = F.coalesce(F.col("fit.allow"), F.col("block_score") < 0.5)
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.when(allow, "allow").otherwise("block").alias("verdict"), "block_score")
