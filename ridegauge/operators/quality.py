"""Data-quality views: field validity, late records and corrections, exact repeats, clock losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions import parsing
from ridegauge.sources.layouts import GREEN_LAYOUT

# Fields the reports read, with the rule that decides whether a value is valid.
CAB_CHECKS = [
    ("start_time", parsing.parse_ymd24),
    ("end_time", parsing.parse_ymd24),
    ("duration_s", parsing.parse_seconds),
    ("distance_mi", parsing.parse_miles),
    ("company", lambda c: F.when(parsing.is_digits(c), c)),
]
GREEN_CHECKS = [
    ("pickup_time", parsing.parse_mdy12),
    ("dropoff_time", parsing.parse_mdy12),
    ("distance_mi", parsing.parse_miles),
]


def _profile(records: DataFrame, source: str, checks) -> DataFrame:
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for name, rule in checks:
        col = F.col(name)
        aggs.append(F.count(col).alias(f"{name}__present"))
        aggs.append(F.count(rule(col)).alias(f"{name}__valid"))
    totals = records.agg(*aggs)
    rows = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(name).alias("field"),
            (F.col("_rows") - F.col(f"{name}__present")).alias("missing"),
            (F.col(f"{name}__present") - F.col(f"{name}__valid")).alias("invalid"),
            F.col(f"{name}__valid").alias("valid"),
        )
        for name, _ in checks
    ]
    return totals.select(F.inline(F.array(*rows)))


def data_quality_profile(cab: DataFrame, green: DataFrame) -> DataFrame:
    """Missing, invalid and valid counts per source and field, one pass per table."""
    return _profile(cab, "a", CAB_CHECKS).unionByName(_profile(green, "b", GREEN_CHECKS))


FILE_MONTH_RE = r"(?:\A|/)([0-9]{4})-([0-9]{2})(?:/|\z)"


def months_late(pickup: Column) -> Column:
    """Months from a pickup to the month in ``src_file``; null without either."""
    file_year = F.regexp_extract("src_file", FILE_MONTH_RE, 1).try_cast("int")
    file_month = F.regexp_extract("src_file", FILE_MONTH_RE, 2).try_cast("int")
    return ((file_year * 12 + file_month) - (F.year(pickup) * 12 + F.month(pickup))).cast("int")


def late_rows(cab: DataFrame) -> DataFrame:
    """Records that sit in a later month's file than their pickup month."""
    pickup = parsing.parse_ymd24("start_time")
    out = cab.select("ride_id", "src_file", pickup.alias("pickup_ts"),
                     months_late(pickup).alias("months_late"))
    return out.where(F.col("months_late") > 0)


def late_corrections(log: DataFrame) -> DataFrame:
    """How long each month's published figures kept changing, from ``versions.change_log``.

    One row per pickup month and delay in months, with the ``corrections`` that arrived with
    that delay and ``settled``, the share of all known corrections of that month that had
    arrived by then. A ride counts for the month it was published under, so for the pickup
    of the version that was corrected; without one it is left out, as are files without a
    month in their path.
    """
    pickup = parsing.parse_ymd24("before.start_time")
    counts = log.groupBy(F.date_format(pickup, "yyyy-MM").alias("trip_month"), months_late(pickup).alias("months_late")).agg(
        F.count(F.lit(1)).alias("corrections")).where("trip_month is not null and months_late is not null")
    month = Window.partitionBy("trip_month")
    return counts.withColumn("settled", F.sum("corrections").over(month.orderBy("months_late")) / F.sum("corrections").over(month))


def dedupe_exact_rows(records: DataFrame) -> DataFrame:
    """Distinct rows over all columns; NULLs compare equal, text compares exactly.

    Repeats are collapsed by a partial aggregate on each executor before the
    shuffle, so a record repeated very many times costs one shuffled row per
    task.
    """
    return records.distinct()


def clock_mode_losses(green: DataFrame) -> DataFrame:
    """Layout-B trips whose date-blind duration differs from elapsed time.

    ``dropped`` trips get a negative clock duration and leave the duration
    histogram; ``shortened`` trips (over a day) are counted too short. The
    two durations differ exactly when pickup and drop-off fall on different
    dates (elapsed minus clock is 86400 times the day difference), so the
    filter compares dates and stays small wherever Catalyst places it.
    """
    pickup = GREEN_LAYOUT.pickup_ts()
    dropoff = GREEN_LAYOUT.dropoff_ts()
    t = green.select("pickup_time", "dropoff_time", pickup.alias("p"), dropoff.alias("d"))
    t = t.where(F.col("p").cast("date") != F.col("d").cast("date"))
    clock = parsing.clock_diff_seconds("p", "d")
    out = t.select("pickup_time", "dropoff_time", clock.alias("clock_seconds"),
                   parsing.elapsed_seconds("p", "d").alias("elapsed_seconds"))
    return out.withColumn(
        "kind", F.when(F.col("clock_seconds") < 0, "dropped").otherwise("shortened"))
