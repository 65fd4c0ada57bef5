"""Shares of a total and side-by-side comparisons of sources.

Both work on frequency tables (one row per source and key), never on trips.
A share divides each count by its source's total through a window over the
aggregated rows. A comparison lines sources up by key with conditional sums,
so a key missing from one source shows 0 rather than shifting the series.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(counts: DataFrame, value: str = "trips", by: Sequence[str] = ("source",),
                   name: str = "pct") -> DataFrame:
    """Each count as a percentage of the total of its ``by`` group."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return counts.withColumn(name, F.col(value).cast("double") * 100.0 / total)


def side_by_side(counts: DataFrame, key: str | Sequence[str], value: str, sources: Sequence[str] = ("a", "b"),
                 prefix: str | None = None, fill=0) -> DataFrame:
    """Pivot ``(source, key, value)`` rows to one row per key, one column per source.

    The source list is fixed, so this is a plain conditional aggregation: no
    extra pass to discover pivot values. Absent combinations become ``fill``.
    """
    prefix = prefix if prefix is not None else f"{value}_"
    cols = [
        F.coalesce(F.sum(F.when(F.col("source") == s, F.col(value))), F.lit(fill))
        .alias(f"{prefix}{s}")
        for s in sources
    ]
    keys = [key] if isinstance(key, str) else list(key)
    return counts.groupBy(*keys).agg(*cols)


def compare_shares(histogram: DataFrame, exclude: Iterable, sources: Sequence[str] = ("a", "b")) -> DataFrame:
    """Percent of each source's trips per bracket, after dropping ``exclude``.

    Excluded brackets are dropped after the share window rather than before,
    so the filter stays on the aggregated rows instead of being pushed down
    into the scan, where it would re-evaluate the bracket of every trip.
    """
    kept = ~F.col("bracket").isin(list(exclude)) if exclude else F.lit(True)
    total = F.sum(F.when(kept, F.col("trips"))).over(Window.partitionBy("source"))
    shares = histogram.withColumn("pct", F.col("trips").cast("double") * 100.0 / total)
    return side_by_side(shares.where(kept), "bracket", "pct", sources, prefix="pct_", fill=0.0)


def compare_counts(counts: DataFrame, key: str, sources: Sequence[str] = ("a", "b")) -> DataFrame:
    """Trip counts per key, one column per source, 0 where a source has none."""
    return side_by_side(counts, key, "trips", sources, prefix="trips_", fill=0)


def hour_label(hour: str = "hour"):
    """Hour 1-24 for charts: midnight (hour 0) is shown as 24."""
    h = F.col(hour)
    return F.when(h == 0, F.lit(24)).otherwise(h).cast("int")
