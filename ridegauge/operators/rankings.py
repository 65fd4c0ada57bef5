"""Orderings, top-k reports and thresholds over frequency tables.

All rankings run on aggregated tables whose size is bounded by a calendar or
a code list (at most 366 days per source, one row per company code), never on
trip rows, so a window per source is cheap at any input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.operators import metrics


def numeric_text_order(c: Column | str) -> list[Column]:
    """Sort keys that order digit text by integer value, of any length.

    Zero padding is stripped and shorter numbers come first, so '8' precedes
    '10' and '0104' sits beside '104'; the raw text breaks the tie.
    """
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, r"\A0+(?=[0-9])", "")
    return [F.length(stripped), stripped, c]


def sort_by_numeric_key(company_counts: DataFrame) -> DataFrame:
    """Company volume table numbered in the integer order of its codes."""
    w = Window.orderBy(*numeric_text_order("company"))
    return company_counts.select(
        F.row_number().over(w).cast("int").alias("position"), "company", "trips")


def top_days(day_counts: DataFrame, k: int = 5, busiest: bool = True) -> DataFrame:
    """The k days per source with the most (or fewest) trips.

    Ties are settled by month, then day, so exactly min(k, days) rows come
    back per source with rank 1..k.
    """
    trips_order = F.desc("trips") if busiest else F.asc("trips")
    w = Window.partitionBy("source").orderBy(trips_order, F.asc("month"), F.asc("day"))
    ranked = day_counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "source", "rank", "month", "day", "day_label", "trips")


def busiest_days(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k calendar days with the most trips per source."""
    return top_days(metrics.trips_by_day(trips), k, busiest=True)


def quietest_days(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k calendar days with the fewest trips per source, among days with any."""
    return top_days(metrics.trips_by_day(trips), k, busiest=False)


def companies_above(company_counts: DataFrame, threshold: int = 50000) -> DataFrame:
    """Companies with strictly more than ``threshold`` trips."""
    return company_counts.where(F.col("trips") > threshold).select("company", "trips")


def companies_below(company_counts: DataFrame, threshold: int = 50000) -> DataFrame:
    """Companies with strictly fewer than ``threshold`` trips."""
    return company_counts.where(F.col("trips") < threshold).select("company", "trips")


def preview_trips(cab: DataFrame, n: int = 10) -> DataFrame:
    """The n smallest distinct ride ids with the start text of their latest version.

    Each task cuts its rows to the n smallest ids before the shuffle, so one
    scan is enough and few rows move; the latest file wins, as in the version merge.
    """
    place = F.dense_rank().over(Window.orderBy("ride_id"))
    rows = cab.select("ride_id", "src_file", "start_time").withColumn("place", place).where(F.col("place") <= n)
    latest = rows.groupBy("ride_id").agg(
        F.max(F.struct("src_file", "start_time")).alias("v"))
    return latest.select("ride_id", F.col("v.start_time").alias("start_time"))
