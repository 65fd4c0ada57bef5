"""Frequency tables and scalar metrics over the typed trip table.

Every frequency table is ``groupBy(keys).count()``: Spark plans a partial
aggregate before the shuffle, so a hot key (one company can hold a large
share of all trips) is combined on each executor and the shuffle carries at
most one row per key and task. Means and counts are single ``agg`` calls,
computed together in one pass and never collected. Summaries have a row for
each source in the trips; ``sources`` adds rows for those without any trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import buckets, parsing


def finite(number: Column | str) -> Column:
    """``number`` when it is finite, else NULL."""
    n = F.col(number) if isinstance(number, str) else number
    return F.when(~F.isnan(n) & (F.abs(n) != F.lit(float("inf"))), n)


def finite_miles() -> Column:
    """trip_miles when it is a finite number, else NULL."""
    return finite("trip_miles")


def count_by_key(df: DataFrame, *keys: Column | str, name: str = "trips") -> DataFrame:
    """Rows per key: the base of every frequency table."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_present(df: DataFrame, *keys: Column | str, name: str = "trips") -> DataFrame:
    """Rows per key, counting only rows whose keys are all present (not NULL).

    Rows with a missing key fall into groups that count 0 and are dropped
    after the aggregate, rather than being filtered out before it. A filter
    on a derived key would be pushed below the projection that derives it,
    so every row would parse its text twice: once to filter, once to group.
    """
    named = df.select(*keys)
    cols = named.columns
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    counts = named.groupBy(*cols).agg(F.count(F.when(present, 1)).alias(name))
    return counts.where(F.col(name) > 0)


SOURCES = ("a", "b")


def every_source(summary: DataFrame, counts: Sequence[str], sources: Sequence[str]) -> DataFrame:
    """``summary`` and a row for each of ``sources`` that it lacks, whose ``counts`` are 0 and means NULL."""
    if not sources:
        return summary
    listed = summary.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, sources))).alias("source"))
    return listed.join(summary, "source", "full").fillna(0, list(counts)).select(summary.columns)


def trip_count(trips: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
    """Records per source, whatever their field values."""
    return every_source(count_by_key(trips, "source"), ["trips"], sources)


def _digit_company() -> Column:
    """The company value when it is made only of digits, else NULL."""
    return F.when(parsing.is_digits("company"), F.col("company")).alias("company")


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per source and duration bracket; NULL or negative seconds left out."""
    secs = F.col("trip_seconds")
    bracket = F.when(secs >= 0, buckets.duration_bucket(secs)).cast("int")
    return count_present(trips, "source", bracket.alias("bracket"))


def distance_histogram(trips: DataFrame, preset: str = "project") -> DataFrame:
    """Trips per source and distance bracket; NULL distances left out."""
    return count_present(
        trips, "source", buckets.distance_bucket("trip_miles", preset).alias("bracket"))


def trips_by_company(trips: DataFrame) -> DataFrame:
    """Trips per company value made only of digits, compared as written."""
    return count_present(trips, _digit_company())


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per source and pickup hour, every day pooled."""
    return count_present(trips, "source", F.hour("pickup_ts").cast("int").alias("hour"))


def trips_by_month(trips: DataFrame) -> DataFrame:
    """Trips per source and pickup month, years pooled."""
    return count_present(trips, "source", F.month("pickup_ts").cast("int").alias("month"))


def trips_by_day(trips: DataFrame) -> DataFrame:
    """Trips per source and calendar day (month, day), years pooled."""
    counts = count_present(
        trips, "source",
        F.month("pickup_ts").cast("int").alias("month"),
        F.dayofmonth("pickup_ts").cast("int").alias("day"),
    )
    return counts.select("source", "month", "day",
                         parsing.day_label("month", "day").alias("day_label"), "trips")


def company_monthly_counts(trips: DataFrame) -> DataFrame:
    """Trips per digit company code and pickup month."""
    return count_present(trips, _digit_company(), F.month("pickup_ts").cast("int").alias("month"))


def company_hourly_counts(trips: DataFrame) -> DataFrame:
    """Trips per digit company code and pickup hour, every day pooled."""
    return count_present(trips, _digit_company(), F.hour("pickup_ts").cast("int").alias("hour"))


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per source and pickup day of the week, 1 (Monday) to 7 (Sunday)."""
    weekday = (F.weekday("pickup_ts") + 1).cast("int")
    return count_present(trips, "source", weekday.alias("weekday"))


def distinct_companies(cab: DataFrame) -> DataFrame:
    """Every distinct non-NULL company value, junk included."""
    return cab.select("company").where(F.col("company").isNotNull()).distinct()


def company_count(cab: DataFrame) -> DataFrame:
    """Distinct company values: all of them, and the digit codes only."""
    c = F.col("company")
    return cab.agg(
        F.count_distinct(c).alias("all_values"),
        F.count_distinct(F.when(parsing.is_digits(c), c)).alias("digit_codes"),
    )


def approx_distinct_companies(cab: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of company_count for very large exports.

    The sketch is merged across tasks, so memory stays fixed however many
    rows there are; ``rsd`` is the target relative standard deviation.
    """
    c = F.col("company")
    return cab.agg(
        F.approx_count_distinct(c, rsd).cast("double").alias("all_values_estimate"),
        F.approx_count_distinct(F.when(parsing.is_digits(c), c), rsd)
        .cast("double").alias("digit_codes_estimate"),
    )


def non_empty_counts(trips: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
    """Rows, rows with a company and rows with a usable pickup, per source."""
    counts = trips.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("company").alias("with_company"),
        F.count("pickup_ts").alias("with_pickup"),
    )
    return every_source(counts, ["rows", "with_company", "with_pickup"], sources)


def _mean_parts() -> list[Column]:
    secs = F.when(F.col("trip_seconds") >= 0, F.col("trip_seconds"))
    miles = finite_miles()
    return [
        F.count(F.lit(1)).alias("records"),
        F.avg(secs).alias("avg_seconds"),
        F.count(secs).alias("n_seconds"),
        F.avg(miles).alias("avg_miles"),
        F.count(miles).alias("n_miles"),
        F.sum(miles).alias("sum_miles"),
    ]


def trip_averages(trips: DataFrame, days: int = 366, sources: Sequence[str] = ()) -> DataFrame:
    """One summary row per source, every mean computed in the same pass.

    avg_seconds counts durations >= 0 (zeros included); avg_miles counts
    finite distances; miles_per_record divides the distance sum by all
    records; mph is avg_miles * 3600 / avg_seconds, a ratio of means;
    per_day_floor is records over ``days``, rounded down.
    """
    m = every_source(trips.groupBy("source").agg(*_mean_parts()), ["records", "n_seconds", "n_miles"], sources)
    return m.select(
        "source", "records", "avg_seconds", "avg_miles",
        F.try_divide(F.coalesce("sum_miles", F.lit(0.0)), F.col("records")).alias("miles_per_record"),
        F.try_divide(F.col("avg_miles") * 3600, F.col("avg_seconds")).alias("mph"),
        F.floor(F.col("records") / F.lit(days)).cast("bigint").alias("per_day_floor"),
    )


def avg_duration(trips: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
    """Mean of durations >= 0 per source, with the number averaged."""
    secs = F.when(F.col("trip_seconds") >= 0, F.col("trip_seconds"))
    means = trips.groupBy("source").agg(F.avg(secs).alias("avg_seconds"), F.count(secs).alias("n"))
    return every_source(means, ["n"], sources)


def avg_distance(trips: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
    """Mean of finite distances per source, with the number averaged."""
    miles = finite_miles()
    means = trips.groupBy("source").agg(F.avg(miles).alias("avg_miles"), F.count(miles).alias("n"))
    return every_source(means, ["n"], sources)


def avg_distance_per_record(trips: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
    """Sum of finite distances over the number of all records, per source."""
    miles = finite_miles()
    means = trips.groupBy("source").agg(
        F.try_divide(F.coalesce(F.sum(miles), F.lit(0.0)), F.count(F.lit(1)))
        .alias("miles_per_record"),
        F.count(F.lit(1)).alias("records"),
    )
    return every_source(means, ["records"], sources)


def distance_by_hour(trips: DataFrame) -> DataFrame:
    """Mean finite distance per source and pickup hour, every day pooled, with the number averaged."""
    rows = trips.select("source", F.hour("pickup_ts").cast("int").alias("hour"), finite_miles().alias("miles"))
    miles = F.when(F.col("hour").isNotNull(), F.col("miles"))
    means = rows.groupBy("source", "hour").agg(F.avg(miles).alias("avg_miles"), F.count(miles).alias("n"))
    return means.where(F.col("n") > 0)


def duration_quantiles(trips: DataFrame, sources: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of durations >= 0 per source, with the number of durations.

    Each task summarises its rows, and the summaries merge into one of bounded size, so no
    source is ever sorted. A result is one of the durations, and its rank is off by at most
    1 / ``accuracy`` of their number.
    """
    secs = F.when(F.col("trip_seconds") >= 0, F.col("trip_seconds"))
    marks = trips.groupBy("source").agg(
        F.percentile_approx(secs, [0.5, 0.9], accuracy).alias("q"), F.count(secs).alias("n"))
    found = marks.select("source", F.get("q", F.lit(0)).alias("median_seconds"), F.get("q", F.lit(1)).alias("p90_seconds"), "n")
    return every_source(found, ["n"], sources)


def avg_speed(trips: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
    """Miles per hour as mean distance * 3600 / mean duration, per source."""
    return trip_averages(trips, sources=sources).select("source", "mph")


def avg_trips_per_day(trips: DataFrame, days: int = 366, sources: Sequence[str] = ()) -> DataFrame:
    """Records over a fixed number of days: floor and exact quotient."""
    counts = every_source(trips.groupBy("source").agg(F.count(F.lit(1)).alias("records")), ["records"], sources)
    return counts.select(
        "source", "records",
        F.floor(F.col("records") / F.lit(days)).cast("bigint").alias("per_day_floor"),
        (F.col("records") / F.lit(days)).cast("double").alias("per_day"),
    )


def histogram_total(trips: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Trips counted by the duration and distance histograms, per source.

    All totals come from one global aggregate, so every listed source gets
    both rows, with 0 when its histogram is empty.
    """
    src = F.col("source")
    cols = []
    for s in sources:
        cols.append(F.count(F.when((src == s) & (F.col("trip_seconds") >= 0), 1)).alias(f"{s}_duration"))
        cols.append(F.count(F.when((src == s) & F.col("trip_miles").isNotNull(), 1)).alias(f"{s}_distance"))
    t = trips.agg(*cols)
    rows = [
        F.struct(F.lit(s).alias("source"), F.lit(h).alias("histogram"),
                 F.col(f"{s}_{h}").alias("total"))
        for s in sources for h in ("duration", "distance")
    ]
    return t.select(F.inline(F.array(*rows)))
