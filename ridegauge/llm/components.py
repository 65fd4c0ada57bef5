"""Connected components of a link table by alternating star contractions.

Every round points each node at the smallest neighbour it knows, first for
larger neighbours, then for smaller ones. Rounds grow with the logarithm of
the longest chain. Hubs are safe: the minimum is a partial aggregate, and the
join back to the links has one row per node on its other side, so Spark can
split the hub's rows over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.checkpoints import saved


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (both.join(_lowest(both), "a").where("b > a")
             .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
    low = _lowest(large)
    joined = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for all nodes but the smallest ones.

    ``links`` has two bigint columns ``a`` and ``b``. Links of a node with itself, repeated
    links and links with a null end add nothing. No links give no rows.
    """
    links = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _digest(links)
    while now != before:
        links = saved(_round(links))
        before, now = now, _digest(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
