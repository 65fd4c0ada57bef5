"""From text records to the typed trip table, and per-row field views.

``trips`` is the table every metric reads:

    source STRING, ride_id STRING, src_file STRING, pickup_ts TIMESTAMP_NTZ,
    dropoff_ts TIMESTAMP_NTZ, trip_seconds BIGINT, trip_miles DOUBLE,
    company STRING

It is a union of one projection per layout, so building it is a narrow,
pipelined step; queries that need only some columns let Catalyst prune the
others, parse expressions included.

The other functions here are row-for-row views that show one typing rule at
a time next to its input text, for auditing a rule over a whole export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import buckets, parsing
from ridegauge.sources.layouts import CAB_LAYOUT, GREEN_LAYOUT, Layout


def typed(records: DataFrame, layout: Layout, details: tuple[str, ...] = ()) -> DataFrame:
    """Typed trip rows of one layout's text records."""
    return layout.typed(records, details=details)


def trips(cab: DataFrame | None, green: DataFrame | None,
          green_duration: str = "clock", details: tuple[str, ...] = ()) -> DataFrame:
    """One typed trip table over both layouts (either side may be None).

    ``green_duration`` chooses how layout-B trip seconds are derived:
    ``clock`` (date-blind difference of times of day, the fleet reports'
    rule) or ``elapsed`` (full elapsed time). ``details`` adds columns of
    ``layouts.MONEY`` and ``layouts.PLACES``.
    """
    parts = []
    if cab is not None:
        parts.append(typed(cab, CAB_LAYOUT, details))
    if green is not None:
        parts.append(typed(green, GREEN_LAYOUT.with_duration(green_duration), details))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_sources(cab: DataFrame, green: DataFrame) -> DataFrame:
    """Every record of both layouts as a typed trip row with its source."""
    return trips(cab, green)


def _texts(cab: DataFrame, green: DataFrame, cab_cols, green_cols, names):
    a = cab.select(F.lit("a").alias("source"),
                   *[F.col(c).alias(n) for c, n in zip(cab_cols, names)])
    b = green.select(F.lit("b").alias("source"),
                     *[F.col(c).alias(n) for c, n in zip(green_cols, names)])
    return a.unionByName(b)


def parse_timestamps(cab: DataFrame, green: DataFrame) -> DataFrame:
    """Pickup and drop-off text of both layouts beside their timestamps."""
    a = cab.select(
        F.lit("a").alias("source"),
        F.col("start_time").alias("pickup_text"),
        F.col("end_time").alias("dropoff_text"),
        parsing.parse_ymd24("start_time").alias("pickup_ts"),
        parsing.parse_ymd24("end_time").alias("dropoff_ts"),
    )
    b = green.select(
        F.lit("b").alias("source"),
        F.col("pickup_time").alias("pickup_text"),
        F.col("dropoff_time").alias("dropoff_text"),
        parsing.parse_mdy12("pickup_time").alias("pickup_ts"),
        parsing.parse_mdy12("dropoff_time").alias("dropoff_ts"),
    )
    return a.unionByName(b)


def parse_trip_miles(cab: DataFrame, green: DataFrame) -> DataFrame:
    """Distance text of both layouts beside its DOUBLE value."""
    t = _texts(cab, green, ["distance_mi"], ["distance_mi"], ["distance_mi"])
    return t.withColumn("trip_miles", parsing.parse_miles("distance_mi"))


def parse_trip_seconds(cab: DataFrame) -> DataFrame:
    """Layout-A recorded duration text beside its BIGINT value."""
    return cab.select(
        "ride_id", "src_file", "duration_s",
        parsing.parse_seconds("duration_s").alias("trip_seconds"),
    )


def derive_duration(green: DataFrame, mode: str = "clock") -> DataFrame:
    """Layout-B trip seconds from the two timestamps (``clock`` or ``elapsed``)."""
    layout = GREEN_LAYOUT.with_duration(mode)
    return green.select(
        "pickup_time", "dropoff_time", layout.trip_seconds().alias("trip_seconds")
    )


def _pickup(cab: DataFrame, green: DataFrame) -> DataFrame:
    a = cab.select(F.lit("a").alias("source"), F.col("start_time").alias("pickup_text"),
                   parsing.parse_ymd24("start_time").alias("pickup_ts"))
    b = green.select(F.lit("b").alias("source"), F.col("pickup_time").alias("pickup_text"),
                     parsing.parse_mdy12("pickup_time").alias("pickup_ts"))
    return a.unionByName(b)


def pickup_hour(cab: DataFrame, green: DataFrame) -> DataFrame:
    """Hour 0-23 of every pickup, both layouts."""
    return _pickup(cab, green).select(
        "source", "pickup_text", F.hour("pickup_ts").cast("int").alias("hour"))


def pickup_month(cab: DataFrame, green: DataFrame) -> DataFrame:
    """Month 1-12 of every pickup, years pooled, both layouts."""
    return _pickup(cab, green).select(
        "source", "pickup_text", F.month("pickup_ts").cast("int").alias("month"))


def pickup_month_day(cab: DataFrame, green: DataFrame) -> DataFrame:
    """Month, day and unpadded ``M-d`` label of every pickup, both layouts."""
    p = _pickup(cab, green)
    month = F.month("pickup_ts").cast("int")
    day = F.dayofmonth("pickup_ts").cast("int")
    return p.select(
        "source", "pickup_text", month.alias("month"), day.alias("day"),
        F.when(F.col("pickup_ts").isNotNull(), parsing.day_label(month, day)).alias("day_label"),
    )


def duration_bucket(cab: DataFrame, green: DataFrame) -> DataFrame:
    """Every trip's duration and duration bracket, both layouts."""
    t = trips(cab, green).select("source", "trip_seconds")
    return t.withColumn("bracket", buckets.duration_bucket("trip_seconds"))


def distance_bucket(cab: DataFrame, green: DataFrame, preset: str = "project") -> DataFrame:
    """Every trip's distance and distance bracket, both layouts."""
    t = trips(cab, green).select("source", "trip_miles")
    return t.withColumn("bracket", buckets.distance_bucket("trip_miles", preset))


def clock12_to_hour(green: DataFrame) -> DataFrame:
    """Hour 0-23 from the time-of-day part of layout-B pickup text."""
    t = parsing.clock12_text("pickup_time")
    return green.select("pickup_time", t.alias("time_text"),
                        parsing.clock12_hour(t).alias("hour"))


def clock12_to_clock24(green: DataFrame) -> DataFrame:
    """Layout-B pickup time of day rewritten as ``HH:mm:ss``."""
    t = parsing.clock12_text("pickup_time")
    return green.select("pickup_time", parsing.clock12_to_24(t).alias("clock24"))


def datetime12_to_hour(green: DataFrame) -> DataFrame:
    """Hour of the fully validated layout-B pickup timestamp."""
    return green.select(
        "pickup_time", F.hour(parsing.parse_mdy12("pickup_time")).cast("int").alias("hour"))


def date_text_parts(cab: DataFrame) -> DataFrame:
    """Hour, month and day cut out of layout-A start text, unvalidated.

    These are the text keys a line-slicing extractor would produce: the two
    characters 8 and 7 from the end, and the second and third ``-`` parts of
    the text before the first space.
    """
    s = F.col("start_time")
    date_text = F.split(s, " ", 2)[0]
    parts = F.split(date_text, "-")
    month_text = F.get(parts, 1)
    day_text = F.get(parts, 2)
    return cab.where(s.isNotNull()).select(
        "start_time",
        F.when(F.length(s) >= 8, F.substring(s, -8, 2)).alias("hour_text"),
        date_text.alias("date_text"),
        month_text.alias("month_text"),
        day_text.alias("day_text"),
        F.concat(month_text, F.lit("-"), day_text).alias("day_key"),
    )


def numeric_cast(cab: DataFrame) -> DataFrame:
    """Distinct company values through a number and back, dropping zero padding."""
    n = parsing.numeric_key("company")
    return (cab.select("company").where(F.col("company").isNotNull()).distinct()
            .select("company", n.alias("company_number"),
                    n.cast("string").alias("company_text")))
